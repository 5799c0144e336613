"""DataFrame-to-DataFrame operators: extraction, normalisation, pairing, reports."""
