"""Structured Streaming jobs: ingest, live minute series, sliding breakdowns and more."""
