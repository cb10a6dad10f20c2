"""Exact batch and streaming analytics over financial transactions, on PySpark."""

__version__ = "0.1.0"
