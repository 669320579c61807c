"""Paper jobs.

A data directory contains either JSON files under ``paper_files`` or a ``paper_files.parquet`` table with one row per
file. Jobs that only read the index or the current papers also accept the directory of a persisted index.
"""
