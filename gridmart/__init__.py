"""Cleaning, warehousing and reporting of electricity-sector data on Apache Spark."""

__version__ = "0.1.0"
