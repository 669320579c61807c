"""DuckDB reference queries that the tests compare job results against.

The queries live in the ``sql`` directories next to the jobs and favour clarity over performance: they use the all-pairs
joins and whole-group windows that the jobs deliberately avoid. ``$name(arguments)`` expands to one of the macros below.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

from tramfolio.functions.keywords import STOPWORDS

_DATE = r"\d\d\d\d-\d\d-\d\d"
_CLOCK = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]+"
_TRIM_PATTERN = f"'^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$'"


def _list_field_sql(key: str, separator: str) -> str:
    split_sql = f"regexp_split_to_array(record ->> '$.{key}', '{separator}')"
    trimmed_sql = (
        f"[regexp_replace(piece, {_TRIM_PATTERN}, '', 'g') FOR piece IN {split_sql}]"
    )
    return (
        f"CASE json_type(record, '$.{key}') "
        f"WHEN 'ARRAY' THEN [coalesce(element, 'null') FOR element IN (record ->> '$.{key}[*]')] "
        f"WHEN 'VARCHAR' THEN [piece FOR piece IN {trimmed_sql} IF piece <> ''] ELSE [] END"
    )


_SQL_MACROS = {
    "integer": r"CASE WHEN regexp_full_match({0}, '[+-]?\d+') THEN try_cast({0} AS INTEGER) END",
    "coordinate": (
        r"CASE WHEN regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        "THEN try_cast(try_cast({0} AS DECIMAL(38, 20)) AS DECIMAL(9, 6)) END"
    ),
    "timestamp": (
        f"CASE WHEN regexp_full_match({{0}}, '{_DATE}([ T]{_CLOCK}{_TIMEZONE_PATTERN}?)?') AND {{0}} >= '0001' "
        f"THEN try_cast(regexp_replace({{0}}, '{_TIMEZONE_PATTERN}$', '') AS TIMESTAMP) END"
    ),
    "seconds": "((epoch_us({1}) - epoch_us({0})) / 1e6)",
    "present": (
        "CASE WHEN (record -> '$.{0}')::VARCHAR NOT IN ('null', '\"\"', '0', '0.0', 'false', '[]', '{{}}') "
        "THEN record ->> '$.{0}' END"
    ),
    "folded": f"translate({{0}}, '{ascii_uppercase}', '{ascii_lowercase}')",
    "padding": _TRIM_PATTERN,
    "authors": _list_field_sql("authors", ","),
    "categories": _list_field_sql("categories", _WHITESPACE_PATTERN),
    "stopwords": str(STOPWORDS),
}


def transit_sql(job_name: str) -> str:
    """Return a transit job's reference query, which reads the ``raw_<table>`` and ``event_files`` views."""
    return _render_statement(
        "transit", ("loaded_feed", "uploaded_records"), _read("transit", job_name)
    )


def paper_sql(job_name: str) -> str:
    """Return a paper job's reference query, which reads the ``paper_files`` and ``paper_requests`` views."""
    return with_indexed_papers_ctes(_read("papers", job_name))


def with_indexed_papers_ctes(query: str) -> str:
    """Prepend the common table expressions from ``indexed_papers.sql`` to a query and expand its macros."""
    return _render_statement("papers", ("indexed_papers",), query)


def _render_statement(domain: str, cte_files: tuple[str, ...], query: str) -> str:
    template = f"WITH\n{','.join(_read(domain, name) for name in cte_files)}SELECT * FROM (\n{query})"
    return re.sub(
        r"\$(\w+)\(([\w., ]*)\)",
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")),
        template,
    )


def _read(domain: str, name: str) -> str:
    return (
        files(__package__)
        .joinpath(domain, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
