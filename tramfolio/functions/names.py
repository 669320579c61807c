"""Normalisation of person names for matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lower,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
)

from tramfolio.functions.text import WHITESPACE

# Maps accented Latin letters to base letters. Stroked letters have no Unicode decomposition, so they are listed.
_BASE_LETTERS = {"ø": "o", "đ": "d", "ł": "l"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def canonical_name(name: Column) -> Column:
    """Lower-case a name, remove accents and full stops, and put given names first: 'Lärke, A.' becomes 'a larke'."""
    given_first = regexp_replace(lower(name), r"^([^,]*+),([^,]*+)\z", "$2 $1")
    unaccented = translate(
        given_first, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return trim(
        regexp_replace(
            regexp_replace(unaccented, r"[\u0300-\u036f]", ""),
            f"[.,{WHITESPACE}]+",
            " ",
        )
    )


def short_name(canonical: Column) -> Column:
    """Return the first initial and family name, which all variants of a person's name share."""
    return concat_ws(
        " ", substring(canonical, 1, 1), substring_index(canonical, " ", -1)
    )


def is_abbreviated(canonical: Column) -> Column:
    """Check whether the first given name is only an initial."""
    return substring(canonical, 2, 1) == " "


def is_only_initials(name: Column) -> Column:
    """Check whether a name is only initials ('A.', 'A.-B.'), as produced by splitting 'Family, A.' on the comma."""
    return name.rlike(r"^\s*+(?:\p{Lu}\.[\s-]*+)++\z")
