"""Incremental jobs: Structured Streaming ingest and merges of late deliveries."""
