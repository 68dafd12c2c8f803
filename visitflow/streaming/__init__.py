"""Structured Streaming versions of ingestion and the running aggregates."""
