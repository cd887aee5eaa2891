"""Readers for JSON and Parquet deliveries, the drop folder and snapshots."""
