"""Normalize personal names for matching across spelling variants."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, upper

# Map each accented uppercase Latin letter to its base letter using NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.isupper() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_name(column: str) -> Column:
    """Uppercase a name, strip precomposed and combining accents, and separate words with single spaces."""
    unaccented = translate(
        upper(column),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return trim(
        regexp_replace(regexp_replace(unaccented, r"\p{Mn}", ""), r"[\s\p{P}]+", " ")
    )
