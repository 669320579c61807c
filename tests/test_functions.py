"""Test column expressions against hand-computed values and plain Python equivalents."""

from __future__ import annotations

import re
import sys
from collections import Counter
from datetime import datetime, time
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tramfolio.functions.casts import to_coordinate, to_integer, to_wall_clock
from tramfolio.functions.geo import haversine_metres
from tramfolio.functions.keywords import STOPWORDS, content_tokens, most_frequent_tokens
from tramfolio.functions.names import canonical_name, is_only_initials, short_name
from tramfolio.functions.text import WHITESPACE, blank_to_null
from tramfolio.functions.times import (
    interval_to_seconds,
    time_of_day_between,
    format_timestamp,
    timestamp_ntz_literal,
)


def evaluate_expression(spark, expression, texts):
    df = spark.range(1, numPartitions=1).select(
        explode(lit(list(texts)).cast("array<string>")).alias("text")
    )
    return [row[0] for row in df.select(expression(col("text"))).collect()]


def assert_expression_results(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def keywords(text):
    return most_frequent_tokens(content_tokens(text))


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.text(WHITESPACE + "a!~\x00\x7f\u200béà\U0001f68f", max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_blank_to_null_matches_python_strip(spark, texts):
    assert evaluate_expression(spark, blank_to_null, texts) == [
        text.strip() or None for text in texts
    ]


def test_integer_parsing(spark):
    valid = {
        "0": 0,
        "+7": 7,
        "-5": -5,
        "003": 3,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 99 + "1": 1,
    }
    invalid = [
        "1.0",
        "1e3",
        "1_000",
        "2147483648",
        "٣",
        "1 2",
        "+",
        "\x001",
        "1\n",
        "n/a",
    ]
    assert_expression_results(spark, to_integer, valid | dict.fromkeys(invalid))


def test_coordinate_parsing(spark):
    valid = {
        "33.9284455": "33.928446",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999999": "0",
        "999.9999994": "999.999999",
        "5.": "5",
        "+.5": "0.5",
        "12E-3": "0.012",
        "0e99": "0",
        "1e-999999999999": "0",
    }
    invalid = [
        "999.9999995",
        "1000",
        "1e999999999999",
        "NaN",
        "Infinity",
        "1,5",
        "1.2.3",
        ".",
        "1d",
        "0x1p3",
    ]
    assert_expression_results(
        spark,
        to_coordinate,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_timestamp_parsing(spark):
    valid = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T23:59:59.5-08:00": datetime(2025, 3, 9, 23, 59, 59, 500000),
        "2024-02-29 00:00:00.000001": datetime(2024, 2, 29, 0, 0, 0, 1),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2025",
        "2025-3-9",
        "2025-02-30",
        "0000-01-01",
        "2025-03-09Z",
        "2025-03-09 02",
        "2025-03-09 24:00",
    ]
    invalid += [
        "2025-03-09 23:59:60",
        "2025-03-09 02:30.5",
        "2025-03-09 02:30:00.1234567",
        "2025-03-09 02:30+01",
        "now",
    ]
    assert_expression_results(spark, to_wall_clock, valid | dict.fromkeys(invalid))


def test_durations_ignore_daylight_saving(spark):
    def seconds_since_reference(text):
        return interval_to_seconds(
            to_wall_clock(text) - timestamp_ntz_literal("2025-03-09 02:30:00")
        )

    assert_expression_results(
        spark,
        seconds_since_reference,
        {"2025-03-09 03:30:00.5": 3600.5, "2025-03-09 01:30": -3600.0},
    )


def test_time_window_can_span_midnight(spark):
    expected = {
        "2025-03-09 23:00": True,
        "2025-03-09 00:59": True,
        "2025-03-09 01:00": False,
    }
    assert_expression_results(
        spark,
        lambda text: time_of_day_between(to_wall_clock(text), time(23), time(1)),
        expected,
    )


def test_format_timestamp_omits_zero_fractional_seconds(spark):
    expected = {
        "2025-03-09T02:30": "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.25": "2025-03-09 02:30:00.250000",
    }
    assert_expression_results(
        spark, lambda text: format_timestamp(to_wall_clock(text)), expected
    )


def test_distance_across_antimeridian(spark):
    metres = haversine_metres(*map(lit, (0.0, 179.999, 0.0, -179.999)))
    assert spark.range(1).select(metres).first()[0] == pytest.approx(222.39, abs=0.01)


def test_keywords_are_ranked_by_frequency_then_first_occurrence(spark):
    expected = {
        "zeta alpha zeta alpha beta": ["zeta", "alpha", "beta"],
        "Graph models: graph-based GPT4 models use the graph. Naïve résumés.": [
            "graph",
            "models",
            "gpt",
            "sum",
        ],
        "we use the": [],
        "": [],
    }
    assert_expression_results(spark, keywords, expected)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("abAB \u212aİé-", max_size=200), min_size=10, max_size=20))
def test_keywords_match_python_reference(spark, texts):
    counts = [
        Counter(w for w in re.findall("[a-z]{3,}", text.lower()) if w not in STOPWORDS)
        for text in texts
    ]
    assert evaluate_expression(spark, keywords, texts) == [
        sorted(c, key=c.get, reverse=True)[:10] for c in counts
    ]


def test_keyword_extraction_does_not_truncate_long_text(spark):
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    text = (
        " ".join(f"{i:06}".translate(digits_to_letters) for i in range(100_000))
        + " finale finale"
    )
    assert evaluate_expression(spark, keywords, [text])[0][:2] == ["finale", "bbbbbb"]


def test_name_variants_are_normalized(spark):
    full_names = dict.fromkeys(
        ["Åsa Lärkø", " ÅSA  LÄRKØ", "Lärkø, Åsa", "Asa La\u0308rko"], "asa larko"
    )
    assert_expression_results(
        spark,
        canonical_name,
        full_names | {"Lärkø, Å.": "a larko", "A. Larko": "a larko"},
    )
    assert_expression_results(spark, short_name, {"asa b larko": "a larko"})
    assert_expression_results(
        spark,
        is_only_initials,
        {"Å.": True, "A.-B.": True, "A. Larko": False, "": False},
    )
