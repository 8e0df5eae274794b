"""Normalization of ids, labels and names. Trimming removes only spaces, not tabs."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    expr,
    lower,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

# Accented letters preserved in city and category names. Stored names depend on exactly this set,
# although it lacks á, Ã, Õ, Ç and Ñ.
PRESERVED_ACCENTS = "ÁÉÍÓÚÂÊÔÀéíóúâêôàãõçñ"

_SPECIAL_CHAR_PATTERN = "[^A-Za-z0-9 ]"
# No character from this code point upwards decomposes into an ASCII letter, digit or space.
_DECOMPOSITION_END = 0x2200


def clean_id(text: Column) -> Column:
    """Trim and lowercase an id for storage and matching."""
    return lower(trim(text))


def clean_label(text: Column) -> Column:
    """Trim and uppercase a status, state or address line, preserving accents and symbols."""
    return upper(trim(text))


def clean_name(text: Column) -> Column:
    """Reduce a city or category name to ASCII letters, digits, spaces and :data:`PRESERVED_ACCENTS`, uppercased."""
    return clean_label(regexp_replace(text, f"[^A-Za-z0-9 {PRESERVED_ACCENTS}]", ""))


def fold_name(text: Column) -> Column:
    """Strip accents and symbols, collapse spaces and uppercase a name so that its variants compare equal."""
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), _SPECIAL_CHAR_PATTERN, ""
    )
    return clean_label(regexp_replace(unaccented, " +", " "))


def repair_encoding(text: Column) -> Column:
    """Repair one round of mojibake (UTF-8 decoded as Latin-1), leaving other text unchanged."""
    latin_1 = when(text.rlike(r"^[\x00-\xFF]*\z"), text)
    return coalesce(
        try_validate_utf8(encode(latin_1, "ISO-8859-1").cast("string")), text
    )


def weighted_mode(text: str, count_column: str) -> Column:
    """Aggregate pre-counted strings to the non-null value with the highest count; ties go to the smallest value."""
    return expr(
        f"min(struct(-{count_column}, {text})) FILTER (WHERE {text} IS NOT NULL)"
    )[text]


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``F.translate`` arguments mapping characters to the ASCII letters in their canonical decomposition."""
    characters = map(chr, range(0x80, _DECOMPOSITION_END))
    base_by_char = {
        char: base
        for char in characters
        if (
            base := re.sub(
                _SPECIAL_CHAR_PATTERN, "", unicodedata.normalize("NFD", char)
            )
        )
    }
    return "".join(base_by_char), "".join(base_by_char.values())
