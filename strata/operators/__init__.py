"""Reusable DataFrame operators: deduplication, distributed ordering, relational helpers, hierarchy."""
