"""Reusable DataFrame operators: relational helpers, nested-data reshaping, graphs, skew."""
