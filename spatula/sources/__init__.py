"""Readers that turn stored features into DataFrames with the geometry struct."""
