"""Batch and streaming analytics for keyed sensor readings on Apache Spark."""

__version__ = "0.1.0"
