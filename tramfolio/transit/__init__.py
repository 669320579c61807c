"""Schemas, loading and analytics for the five transit feed tables."""
