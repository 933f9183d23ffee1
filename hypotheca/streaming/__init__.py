"""Structured Streaming ingestion of delivered files."""
