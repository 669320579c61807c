"""Helpers for extracting loosely typed fields from a parsed JSON record."""

from __future__ import annotations

import json
import re

_ENCODER = json.JSONEncoder(
    ensure_ascii=False, separators=(",", ":"), check_circular=False
)
_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]++|\\.)*+")|Infinity')


def json_text(value: object) -> str:
    """Serialise a value as compact JSON. Infinity is written as 1e999, so it remains an out-of-range number."""
    text = _ENCODER.encode(value)
    if "Infinity" in text:
        text = _STRING_OR_INFINITY.sub(lambda match: match[1] or "1e999", text)
    return _replace_lone_surrogates(text)


def is_object(record: object) -> bool:
    """Check whether the record is a JSON object."""
    return isinstance(record, dict)


def first_present(record: object, keys: tuple[str, ...]) -> str | None:
    """Return the first truthy value among ``keys``, converted with ``str``, or None if there is none.

    Missing keys, null, '', 0, false, [] and {} are skipped, whereas '0' and whitespace count as present.
    """
    for key in keys:
        if value := _get_field(record, key):
            return _replace_lone_surrogates(str(value))
    return None


def string_under(record: object, key: str) -> str | None:
    """Return the value of ``key`` if it is a string, otherwise None."""
    value = _get_field(record, key)
    return _replace_lone_surrogates(value) if isinstance(value, str) else None


def array_under(record: object, key: str) -> list[str] | None:
    """Return the value of ``key`` if it is an array, otherwise None. Non-string elements are serialised as JSON."""
    value = _get_field(record, key)
    if not isinstance(value, list):
        return None
    return [
        (
            _replace_lone_surrogates(element)
            if isinstance(element, str)
            else json_text(element)
        )
        for element in value
    ]


def _get_field(record: object, key: str) -> object:
    return record.get(key) if isinstance(record, dict) else None


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with '?'. JSON can represent them, but UTF-8 cannot."""
    return text if text.isascii() else text.encode(errors="replace").decode()
