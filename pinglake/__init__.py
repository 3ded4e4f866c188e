"""Batch and streaming Spark jobs that turn a bus position feed into service metrics."""

__version__ = "0.1.0"
