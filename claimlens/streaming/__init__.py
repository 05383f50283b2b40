"""Structured Streaming jobs: incremental review ingestion and live mention counts."""
