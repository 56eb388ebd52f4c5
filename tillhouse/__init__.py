"""Tillhouse: PySpark jobs for a café chain's sales data warehouse."""

__version__ = "0.1.0"
