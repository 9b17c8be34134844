"""Structured Streaming jobs that ingest, score and monitor rows as they arrive."""
