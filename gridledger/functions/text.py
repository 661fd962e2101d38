"""Column expressions for normalizing, comparing and concatenating text."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr

_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
# Letters with a stroke have no Unicode decomposition, so parse the base letter from their name.
_STROKED = re.compile(r"LATIN SMALL LETTER (\w) WITH STROKE")
# Ligatures that expand to two letters.
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    accent_map = {}
    for letter in filter(str.islower, map(chr, range(0x00C0, 0x2000))):
        base = unicodedata.normalize("NFD", letter.casefold()).rstrip(_COMBINING_MARKS)
        if stroke_match := _STROKED.match(unicodedata.name(letter, "")):
            base = stroke_match[1].lower()
        if len(base) == 1 and base != letter and base.islower():
            accent_map[letter] = base
    return accent_map


_ACCENT_MAP = _build_accent_map()
# translate() deletes characters that have no replacement, which strips the combining marks.
_ACCENTED = "".join(_ACCENT_MAP) + _COMBINING_MARKS
_UNACCENTED = "".join(_ACCENT_MAP.values())


def fold_case_and_accents(text: str) -> Column:
    """Lowercase text and strip its accents, preserving whitespace.

    The result is a plain string, so joins and aggregations on it can be hash-based, whereas a
    collation would force a sort. ASCII text skips the accent lookup.
    """
    folded = f"translate(lower({text}), '{_ACCENTED}', '{_UNACCENTED}')"
    for ligature, letters in _LIGATURES.items():
        folded = f"replace({folded}, '{ligature}', '{letters}')"
    return expr(
        f"if(octet_length({text}) = char_length({text}), lower({text}), {folded})"
    )


def match_text(left: str, right: str) -> Column:
    """Test for equality, ignoring case and accents. Return null if either side is null."""
    return expr(f"{left} = {right}") | (
        fold_case_and_accents(left) == fold_case_and_accents(right)
    )


def build_label(*parts: str) -> Column:
    """Join the trimmed parts with a slash, skipping null or blank ones."""
    trimmed = ", ".join(f"nullif(trim({part}), '')" for part in parts)
    return expr(f"concat_ws(' / ', {trimmed})")


def concat_distinct(text: str) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string, or null if there are none.

    Intended for low-cardinality columns.
    """
    values = f"collect_set({text})"
    return expr(
        f"CASE WHEN size({values}) > 0 THEN array_join(sort_array({values}), ', ') END"
    )
