"""Collect, deduplicate, score and report on job postings with Spark."""

__version__ = "0.1.0"
