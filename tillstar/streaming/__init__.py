"""Structured Streaming jobs: feed ingest to bronze and the streaming sales sink."""
