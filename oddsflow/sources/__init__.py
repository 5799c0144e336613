"""Reading stored tables and payloads; writing raw batches, quotes, snapshots and exports."""
