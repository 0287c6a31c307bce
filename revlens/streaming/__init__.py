"""Structured Streaming versions of the ingest and report jobs."""
