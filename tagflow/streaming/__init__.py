"""Incremental processing of read extracts as they land (Structured Streaming)."""
