"""Compare online retail prices with the official consumer price index using Apache Spark."""

__version__ = "0.1.0"
