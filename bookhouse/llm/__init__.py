"""LLM training data preparation: scoring, deduplication, mixing and packing."""
