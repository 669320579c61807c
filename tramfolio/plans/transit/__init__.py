"""Transit jobs.

A data directory contains the five raw tables as ``<table>.csv`` or ``raw_<table>.parquet``. Jobs that only read loaded
tables also accept a warehouse written by ``transit_load``, in which case they skip parsing and validation.
"""
