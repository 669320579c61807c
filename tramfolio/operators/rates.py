"""Target encoding of high-cardinality columns, such as the line or the vehicle, as a single numeric feature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tramfolio.operators.joins import join_lookup


@dataclass(frozen=True)
class GroupRate:
    """Target encoder for the difference between a group's ``value`` per unit of ``exposure`` and the global rate.

    The estimate is shrunk towards 0 by adding ``prior_exposure`` at the global rate to each group, so small groups
    encode close to 0 and unseen groups as 0. The fitted state has one row per group and stays distributed.
    """

    name: str
    group: str
    value: str
    exposure: str
    prior_exposure: float

    def fit(self, train_df: DataFrame) -> DataFrame:
        """Compute the per-group totals and the global rate used by ``apply``."""
        total_value = F.sum(self.value)
        total_exposure = F.sum(self.exposure)
        group_totals_df = train_df.groupBy(self.group).agg(
            total_value.alias("_value"), total_exposure.alias("_exposure")
        )
        return group_totals_df.withColumn(
            "_overall", train_df.agg(try_divide(total_value, total_exposure)).scalar()
        )

    def apply(
        self, df: DataFrame, fitted_df: DataFrame, are_examples: bool = False
    ) -> DataFrame:
        """Add the rate. For training rows, set ``are_examples``: leave-one-out encoding avoids target leakage."""
        value = col("_value")
        exposure = col("_exposure")
        if are_examples:
            value = value - col(self.value)
            exposure = exposure - col(self.exposure)
        excess_rate = (value - col("_overall") * exposure) / (
            exposure + self.prior_exposure
        )
        joined_df = join_lookup(df, fitted_df, [self.group], "left")
        return joined_df.select(
            *df.columns, coalesce(excess_rate, lit(0.0)).alias(self.name)
        )
