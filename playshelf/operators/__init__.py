"""Reusable transformations for building jobs. They take DataFrames and are independent of the data directory."""
