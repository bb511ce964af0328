"""A music streaming data warehouse on Spark that builds a star schema and reports from raw JSON."""

__version__ = "0.1.0"
