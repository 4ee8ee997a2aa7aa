"""Structured Streaming jobs that update store tables exactly once per micro-batch."""
