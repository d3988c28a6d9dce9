"""Whole jobs over a harvest folder: each takes (spark, root) and returns its result table."""
