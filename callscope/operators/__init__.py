"""Reusable DataFrame -> DataFrame operators (joins, aggregates, windows, rules)."""
