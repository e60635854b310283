"""Readers: input tables, dataset splits, CSV file contents and part files."""
