"""Reusable DataFrame transformations that work on any input with the expected schema."""
