"""Reference DuckDB queries for the corpus jobs that have exact results. Tests compare job output against them."""

from __future__ import annotations

from importlib.resources import files


def corpus_sql(name: str) -> str:
    """Return a job's reference query, written against the ``documents``, ``embeddings`` and ``pages`` views."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
