"""Structured Streaming jobs that append validated rows to tables and maintain live views over those tables.

Rows may arrive weeks late and none may be dropped, so no job sets a watermark.
"""
