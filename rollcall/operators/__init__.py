"""Relational building blocks: keep-first, ordered unions, lookups, field maps."""
