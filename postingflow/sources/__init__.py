"""Readers and writers for landing zone inputs, company lists and the table store."""
