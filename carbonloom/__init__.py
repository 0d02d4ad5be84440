"""Spark pipelines for carbon emission factors and CO2e estimates, from API responses to reports."""

__version__ = "0.1.0"
