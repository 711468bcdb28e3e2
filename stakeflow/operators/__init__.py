"""Reusable relational building blocks: ranking, as-of fills, spines, spends, graphs, storage."""
