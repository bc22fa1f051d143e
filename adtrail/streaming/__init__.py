"""Structured Streaming jobs: ingestion into keyed tables, resumes, windows."""
