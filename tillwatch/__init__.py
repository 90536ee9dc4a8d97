"""Batch and streaming customer behaviour analytics for an online shop, built on Spark."""

__version__ = "0.1.0"
