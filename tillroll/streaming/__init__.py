"""Structured Streaming forms of the ingest and incentive jobs."""
