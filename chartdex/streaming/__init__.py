"""Structured Streaming jobs: run-file ingestion, incremental features, response ingestion."""
