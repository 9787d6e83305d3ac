"""Estimate how likes, comments and shares contribute to the reach of a post, using Spark."""

__version__ = "0.2.0"
