"""Load, crawl, curate, count and publish delimited feeds with PySpark."""

__version__ = "0.1.0"
