"""Domain and class allow-lists, as an import applies them to child concepts.

The whole argument is compared with the wildcards, so ``'Drug,*'`` is a list
holding ``'*'`` and ``'Dr%'`` is a literal item, not a pattern.  A wildcard is
resolved here in Python and yields no filter at all, which lets Catalyst drop
the predicate entirely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arborist.functions.labels import relationship_key

# Whole arguments that allow every value, NULL included.
WILDCARDS = ("%", "*", "")


def parse_allow_list(argument: str | None) -> list[str] | None:
    """Items of a comma-separated allow-list, trimmed and lower-cased.

    Returns ``None`` for a wildcard (NULL, ``''``, ``'%'`` or ``'*'``; trailing
    blanks do not count), meaning no filter.
    """
    if argument is None or argument.rstrip() in WILDCARDS:
        return None
    return sorted({item.strip().lower() for item in argument.split(",")})


def allow_list_filter(column: str | Column, argument: str | None) -> Column | None:
    """A predicate that keeps rows whose value is on the list, or ``None``.

    Values compare lower-cased and right-trimmed; a NULL value fails a list.
    """
    items = parse_allow_list(argument)
    if items is None:
        return None
    col = F.col(column) if isinstance(column, str) else column
    return relationship_key(col).isin(items)


def combine(*predicates: Column | None) -> Column | None:
    """AND of the predicates that are not ``None``."""
    out = None
    for p in predicates:
        if p is not None:
            out = p if out is None else (out & p)
    return out
