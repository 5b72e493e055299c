"""Structured Streaming ingestion of deliveries that arrive as files."""
