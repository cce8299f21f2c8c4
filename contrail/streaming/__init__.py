"""Structured Streaming jobs: incremental ingest, dimension upsert and running reports."""
