"""Reusable DataFrame operators: ranges, relational helpers, mutations, batching."""
