"""Words of a text as columns, JVM-side."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that end a word: all but digits and letters.
BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order: digits, letters and anything beyond ASCII. Null has none."""
    found = F.regexp_extract_all(lower_ascii(text), F.lit(f"[^{BREAKS}]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def places(array: Column) -> Column:
    """The indexes of an array from 0; null for an empty one."""
    return F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1))
