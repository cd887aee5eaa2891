"""Audit reports on loaded and rejected records."""
