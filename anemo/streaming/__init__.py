"""Structured Streaming forms of ingest, archive, live tiles, rain and hourly summaries."""
