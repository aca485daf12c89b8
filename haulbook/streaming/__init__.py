"""Structured Streaming jobs over vehicle uploads and landing CSV files."""
