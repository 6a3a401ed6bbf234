"""A retail sales warehouse on Spark that loads raw invoice exports into a validated star schema for reporting."""

__version__ = "0.1.0"
