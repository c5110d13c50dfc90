"""Streaming and batch analytics for cryptocurrency price ticks on Apache Spark."""

__version__ = "0.1.0"
