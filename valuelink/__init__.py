"""Rank football contracts by production per dollar, on Apache Spark."""

__version__ = "0.1.0"
