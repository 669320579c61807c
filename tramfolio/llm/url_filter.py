"""Allow or block URLs by host and path rules, using an equi-join that scales to rule lists of any size.

Each URL is expanded into *expressions*: a host suffix followed by a path prefix. These are joined to the rules on a
short prefix of their SHA-256 digests, and every match is verified against the full digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
)

from tramfolio.llm.frames import ascii_lower, pack_columns, unpack_columns
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.projection import evaluate_once

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from a small list of (action, host, path) tuples."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    fields = [
        col("rule")[index].alias(name)
        for index, name in enumerate(("action", "host", "path"))
    ]
    return spark.range(1).select(explode(rules_array).alias("rule")).select(fields)


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, if any, and the resulting ``verdict``.

    ``rules_df`` has the columns ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when the URL's path starts with the rule's path. The longest rule takes precedence, with ties broken by
    the longer host, then by block over allow. Rules with no host or an unknown action are ignored, and rule paths are
    normalized to start with a slash.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased. A URL that
    is null or lacks ``://`` has an empty host and path and gets the ``default`` verdict. All rows are returned,
    including duplicates, and input columns with the same name as an output column are overwritten.
    """
    url = coalesce(url_col, lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pack_columns(pages_df, host=ascii_lower(host), path=path)
    valid_rules_df = rules_df.filter(
        col("action").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "action",
        ascii_lower(col("host")).alias("suffix"),
        regexp_replace(coalesce("path", lit("")), "^/?", "/").alias("prefix"),
    )

    rule = concat("suffix", "prefix")
    precedence = struct(
        F.length(rule),
        F.length("suffix"),
        col("action") == BLOCK,
        "action",
        rule.alias("rule"),
    )
    hashed_rules_df = _hash_expressions(valid_rules_df, prefix_bytes).select(
        "short", col("digest").alias("wanted"), precedence.alias("fit")
    )
    best_matches_df = (
        join_lookup(
            _hash_expressions(
                _expand_url_expressions(parsed_df, valid_rules_df), prefix_bytes
            ),
            hashed_rules_df,
            ["short"],
        )
        .filter("digest = wanted")
        .groupBy("host", "path")
        .agg(F.max("fit").alias("fit"))
    )
    verdict_cols = {
        "rule": col("fit.rule"),
        "verdict": coalesce("fit.action", lit(default)),
    }
    result_df = join_lookup(
        parsed_df, best_matches_df, ["host", "path"], "left"
    ).withColumns(verdict_cols)
    return unpack_columns(result_df, "host", "path", *verdict_cols)


def _expand_url_expressions(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Explode each URL into host suffixes and path prefixes, limited to the lengths that occur in the rules."""
    # Safe to collect: the size of both sets is bounded by the length of the longest rule.
    lengths = rules_df.agg(
        collect_set(_label_count("suffix")), collect_set(F.length("prefix"))
    ).first()
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in lengths
    )
    return (
        urls_df.select("host", "path")
        .withColumn(
            "labels",
            explode(
                F.filter(
                    label_counts, lambda num_labels: num_labels <= _label_count("host")
                )
            ),
        )
        .withColumn(
            "length",
            explode(F.filter(path_lengths, lambda length: length <= F.length("path"))),
        )
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) AS suffix",
            "left(path, length) AS prefix",
        )
    )


def _label_count(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def _hash_expressions(expressions_df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed_df = evaluate_once(
        expressions_df, digest=unhex(sha2(concat("suffix", "prefix"), 256))
    )
    return hashed_df.withColumn("short", substring("digest", 1, prefix_bytes))
