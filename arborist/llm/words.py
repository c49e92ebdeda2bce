"""Words of a text as column expressions.

A word is a run of digits, letters a-z and characters beyond ASCII; only A-Z is
put in lower case, so accented capitals stay as they are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII characters that are no part of a word, in lower-cased text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or empty text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAP), "")


def row_key(identifier: Column, text: Column) -> Column:
    """A key that only rows with the same id and the same text share, null ids included."""
    return F.struct(identifier.alias("id"), F.xxhash64(text).alias("content"))
