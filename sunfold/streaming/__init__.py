"""Structured Streaming ingestion of landed files and forecast responses."""
