"""Readers for input data and writers for tables, exports and intermediate results."""
