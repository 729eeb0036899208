"""Training data preparation for language models: filtering, deduplication, scans, mixing, formatting and packing."""
