"""Incremental jobs over landing folders: Structured Streaming with checkpoints."""
