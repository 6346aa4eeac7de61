"""Spark jobs that transform a mobile operator's raw exports into validated analytics tables."""

__version__ = "0.1.0"
