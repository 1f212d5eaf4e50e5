"""Offline recommendation analytics on Spark: from raw logs to evaluated top-ten lists."""

__version__ = "0.1.0"
