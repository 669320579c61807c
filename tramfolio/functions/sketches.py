"""Approximate aggregates that use bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2 ** 13 registers take 8 kB and give a standard error of about 1.1%.
_REGISTER_BITS = 13


def build_hll_sketch(values: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values."""
    return hll_sketch_agg(values, _REGISTER_BITS)


def estimate_distinct(values: Column | str) -> Column:
    """Estimate the number of distinct non-null values. Practically exact for cardinalities up to a few hundred."""
    return hll_sketch_estimate(build_hll_sketch(values))
