"""Whole jobs over a folder of input tables; each takes (spark, root) and returns a DataFrame."""
