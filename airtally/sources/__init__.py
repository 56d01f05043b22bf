"""Readers for the input tables, CSV files and file listings."""
