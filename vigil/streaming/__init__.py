"""Structured Streaming jobs: ingest with quarantine, stream metrics and stream rule alerts."""
