"""Ingestion of delivered files into the raw layer."""
