"""Leak and irregular-use analytics for water networks, on Apache Spark."""

__version__ = "0.1.0"
