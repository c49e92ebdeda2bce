"""Column expressions that label, key and link catalog rows.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.  String concatenation uses ``concat``, which yields NULL when
any part is NULL, as SQL string concatenation does (``concat_ws`` would skip
NULL parts instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the external key that ties a catalog row to a vocabulary concept.
EXTERNAL_PREFIX = "OMOP:"

# A name is shown as it is when it holds at least one ASCII letter or digit.
LETTER_OR_DIGIT = "[0-9A-Za-z]"

# Shape of an external key: digits of the concept id, then anything.
EXTERNAL_ID_PATTERN = r"^OMOP:([0-9]+):(.*)$"

# The stored membership predicate; '@' stands for the fact table's alias.
PREDICATE_HEAD = "EXISTS (SELECT 1 FROM concept_ancestor ca WHERE ca.descendant_concept_id = @."
PREDICATE_MIDDLE = " AND ca.ancestor_concept_id = "
PREDICATE_TAIL = ")"

_IDENTIFIER = r"^[A-Za-z_][A-Za-z0-9_]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relationship_key(c: str | Column) -> Column:
    """Relationship, domain and class ids compare lower-cased and right-trimmed."""
    return F.lower(F.rtrim(_col(c)))


def external_id(id_col: str | Column, code_col: str | Column) -> Column:
    """``'OMOP:' + id + ':' + code``; NULL when the code is NULL."""
    return F.concat(F.lit(EXTERNAL_PREFIX), _col(id_col).cast("string"), F.lit(":"), _col(code_col))


def display_name(name_col: str | Column, code_col: str | Column) -> Column:
    """The name when it holds an ASCII letter or digit, otherwise the code."""
    name = _col(name_col)
    return F.when(name.rlike(LETTER_OR_DIGIT), name).otherwise(_col(code_col))


def display_text(prefix: str | None, name_col: str | Column, code_col: str | Column) -> Column:
    """The prefix followed by the display name, with no separator."""
    return F.concat(F.lit(prefix).cast("string"), display_name(name_col, code_col))


def check_identifier(column: str) -> str:
    """Accept only a plain column identifier for pasting into predicate text."""
    import re

    if not isinstance(column, str) or not re.match(_IDENTIFIER, column):
        raise ValueError(f"not a plain column identifier: {column!r}")
    return column


def membership_predicate(concept_column: str, id_col: str | Column) -> Column:
    """The per-row ``SqlSetWhere`` text: facts coded at or below the concept."""
    check_identifier(concept_column)
    return F.concat(
        F.lit(PREDICATE_HEAD + concept_column + PREDICATE_MIDDLE),
        _col(id_col).cast("string"),
        F.lit(PREDICATE_TAIL),
    )


def guid_from_text(text: Column) -> Column:
    """A GUID-shaped id: the md5 hex digest of ``text`` laid out 8-4-4-4-12.

    The same text always yields the same id, so a retried task or a rerun of
    the same import produces the same rows.
    """
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def external_concept_id(external_col: str | Column) -> Column:
    """The concept id in an ``OMOP:<digits>:<rest>`` key, or NULL when malformed."""
    digits = F.regexp_extract(_col(external_col), EXTERNAL_ID_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("bigint")


def external_code(external_col: str | Column) -> Column:
    """The part after the concept id in an ``OMOP:<digits>:<rest>`` key."""
    c = _col(external_col)
    return F.when(c.rlike(EXTERNAL_ID_PATTERN), F.regexp_extract(c, EXTERNAL_ID_PATTERN, 2))
