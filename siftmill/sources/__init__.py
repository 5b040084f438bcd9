"""Readers for extracts and source files, and table storage utilities."""
