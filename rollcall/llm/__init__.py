"""Preparing text for language-model training: cleaning, deduplication, mixing, sharding and search."""
