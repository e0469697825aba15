"""Shelf-price analytics on Spark: build a price history and reports from landed search pages."""

__version__ = "0.1.0"
