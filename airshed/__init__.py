"""Spark jobs and analyses for air-quality sensor networks."""

__version__ = "0.1.0"
