"""Structured Streaming jobs: clean-table ingest, running reports, request scoring."""
