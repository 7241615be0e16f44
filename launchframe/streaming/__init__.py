"""Incremental ingestion of the launch feed with Structured Streaming."""
