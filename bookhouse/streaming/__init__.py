"""Structured Streaming jobs for ingestion, staging and monitoring."""
