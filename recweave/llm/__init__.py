"""Operators for preparing language-model training text: sharding, quality, deduplication, packing and scoring."""
