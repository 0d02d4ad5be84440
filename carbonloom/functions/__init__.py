"""Spark SQL expressions as strings, so that DataFrames and stored views share one definition."""
