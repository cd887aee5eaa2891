"""Data quality checks, quality gates and failure diagnostics."""
