"""Structured Streaming jobs: ingest (log + state + dead letters), metrics and raw landing."""
