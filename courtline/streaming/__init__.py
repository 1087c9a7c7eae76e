"""Incremental ingest with Structured Streaming, ending with the same tables as the batch jobs."""
