"""Readers and writers for input tables, CSV files, published slices and working directories."""
