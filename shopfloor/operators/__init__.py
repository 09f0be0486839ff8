"""Reusable DataFrame operators: ranking, tiles, running totals, top-k."""
