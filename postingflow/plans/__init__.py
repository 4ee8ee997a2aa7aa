"""Batch jobs that run operators against the store and define the transaction boundaries."""
