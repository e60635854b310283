"""Structured Streaming jobs over the inbox of arriving CSV files."""
