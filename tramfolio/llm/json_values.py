"""Strict parsing, canonical serialization and schema validation of individual JSON values."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}

# Maps each single-value JSON Schema keyword to the type it applies to (None for any type) and its validator.
_KEYWORD_VALIDATORS = {
    "type": (
        None,
        lambda value, names: any(
            type(value) in _TYPES[name] for name in _as_list(names)
        ),
    ),
    "enum": (None, lambda value, options: canonical(value) in map(canonical, options)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_OTHER_KEYWORDS = {
    "properties",
    "additionalProperties",
    "items",
    "title",
    "description",
    "default",
    "examples",
}

RESULT_KEY = "$result"


def parse_json(text: str) -> object:
    """Parse a JSON string, converting whole numbers to integers.

    Raise ``ValueError`` on malformed JSON, duplicate keys, non-finite numbers, unpaired surrogates or excessive nesting.
    """
    try:
        value = _DECODER.decode(text)
        canonical(value).encode()
        list(find_result_references(value))
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical(value: object) -> str:
    """Serialize a value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return _ENCODER.encode(value)


def find_result_references(value: object) -> Iterator[str]:
    """Yield the ids of the calls a value depends on. ``{"$result": id}`` references the result of call ``id``."""
    if _is_result_reference(value):
        yield value[RESULT_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from find_result_references(child)


def check_schema(schema: Mapping | bool) -> None:
    """Reject schemas with unsupported types or keywords; ``find_schema_violations`` silently ignores such keywords."""
    if isinstance(schema, bool):
        return
    unknown_types = set(_as_list(schema.get("type", []))) - _TYPES.keys()
    if (
        unsupported := (schema.keys() - _KEYWORD_VALIDATORS.keys() - _OTHER_KEYWORDS)
        | unknown_types
    ):
        raise ValueError(f"unsupported in a schema: {', '.join(sorted(unsupported))}")
    for subschema in (
        *schema.get("properties", {}).values(),
        schema.get("additionalProperties"),
        schema.get("items"),
    ):
        check_schema(subschema or False)


def find_schema_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation. Result references match any schema but ``False``."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_result_reference(value):
        return
    for keyword, (json_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and (json_type is None or type(value) in _TYPES[json_type])
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, dict):
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(value[name], subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _is_result_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is no finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


_DECODER = json.JSONDecoder(
    object_pairs_hook=_parse_object,
    parse_float=_parse_number,
    parse_constant=_parse_number,
)
_ENCODER = json.JSONEncoder(
    ensure_ascii=False, sort_keys=True, separators=(",", ":"), check_circular=False
)
