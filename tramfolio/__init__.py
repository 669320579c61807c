"""Spark jobs that load, validate and analyse transit feeds and harvested paper metadata."""
