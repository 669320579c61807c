"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n\x0b\x0c\r",
        "a",
        "A",
        " a",
        "a ",
        "a  b",
        "a b",
        "a\nb",
        "a\xa0b",
        "a\x1cb",
        "a\x00b",
    ),
    *(
        "É é İ ß",
        "漢字 かな",
        "🙂 🙂",
        "12 345",
        "END end",
        "it's  \n\n we'll  　 go",
        "x" * 3000,
    ),
]

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "id",
        "size",
        "luck",
        "chunk",
        "block",
        "serial",
        "score",
        "kept",
        "host",
        "digest",
        "n_tokens",
    ),
    *("Position", "offset", "json", "rank", "column_0", "a.b", "two words"),
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ne"],
    "bb": ["str", "ung", "sch", "ach", "ne"],
    "cc": ["é", "oux", "ier", "que", "ta"],
}


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def reference_split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def null_last(value: object) -> tuple:
    return value is None, value
