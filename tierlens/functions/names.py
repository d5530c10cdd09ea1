"""Name normalization for matching snapshot names to catalog names."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ALPHANUMERIC = "[^a-z0-9]"


def caseless(name: Column | str) -> Column:
    """Lowercase an entity name for case-insensitive matching, preserving whitespace, accents and punctuation."""
    return F.lower(name)


def slug(name: Column | str) -> Column:
    """Convert a move name to its catalog slug for matching: ``Shadow Ball`` becomes ``shadow-ball``."""
    return F.lower(F.replace(name, F.lit(" "), F.lit("-")))


def fold(name: Column | str) -> Column:
    """Normalize a name for the loosest match: lowercase, decompose (Unicode NFD) and keep only a-z and 0-9."""
    return F.regexp_replace(
        F.translate(F.lower(name), *_build_accent_mapping()), _NON_ALPHANUMERIC, ""
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented characters and their ASCII base letters for ``translate``, as Spark has no NFD function."""
    base_letters = {}
    for character in map(chr, range(0x80, 0x10000)):
        if base := re.sub(
            _NON_ALPHANUMERIC, "", unicodedata.normalize("NFD", character)
        ):
            base_letters[character] = base
    return "".join(base_letters), "".join(base_letters.values())
