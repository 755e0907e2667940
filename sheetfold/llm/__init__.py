"""Operators that prepare training text: cleaning, deduplication, scoring, encoding and packing."""
