"""Runnable jobs. Each takes a session and a data directory, wires inputs to transformations and returns a DataFrame.

Jobs that write output take an ``out_dir``. If it is omitted, they write to a scratch directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
