"""Tillhouse: a bronze, silver and gold data platform for an online shop, built on PySpark."""

__version__ = "0.1.0"
