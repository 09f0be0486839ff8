"""Structured Streaming jobs: raw lines and export deliveries processed as
they arrive, with progress and aggregation state kept in checkpoints so a
stopped job restarts with nothing lost and nothing doubled."""
