"""Revision history of papers across deliveries (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha2, struct, to_json, unhex

from tramfolio.operators.running import previous_value, with_running_measures, total
from tramfolio.papers.records import CONTENT_FIELDS, ORIGIN_COLUMNS
from tramfolio.sources.scratch import materialize


def paper_revisions(versions: DataFrame) -> DataFrame:
    """Return each paper's revisions with their changed fields and validity interval, skipping unchanged redeliveries.

    Fields are compared by SHA-256 digest to avoid shuffling abstracts.
    """
    digests = array(
        *[unhex(sha2(to_json(struct(field)), 256)) for field in CONTENT_FIELDS]
    )
    valid_from = col("delivered_at").cast("timestamp_ntz").alias("valid_from")
    digests_df = versions.select(
        "arxiv_id", *ORIGIN_COLUMNS, valid_from, digests.alias("digests")
    )
    changed_fields = F.filter(
        lit(list(CONTENT_FIELDS)), lambda _, i: col("digests")[i] != col("before")[i]
    )
    is_revision = ~col("digests").eqNullSafe(col("before"))
    numbered_df = with_running_measures(
        materialize(digests_df, "digests"),
        ["arxiv_id"],
        ORIGIN_COLUMNS,
        {"before": previous_value(col("digests"))},
        {"revision_no": total(is_revision.cast("int"))},
    )
    revisions_df = numbered_df.filter(is_revision).select(
        "arxiv_id",
        col("revision_no").cast("int"),
        *ORIGIN_COLUMNS,
        changed_fields.alias("changed_fields"),
        "valid_from",
    )
    valid_to_df = revisions_df.select(
        "arxiv_id",
        (col("revision_no") - 1).alias("revision_no"),
        col("valid_from").alias("valid_to"),
    )
    return revisions_df.join(valid_to_df, ["arxiv_id", "revision_no"], "left")
