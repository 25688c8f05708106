"""Readers and writers for input tables, raw responses, CSV files and stored results."""
