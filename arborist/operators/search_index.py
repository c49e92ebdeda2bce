"""Word indexes of the catalog's display texts, and their drift from the catalog.

The tokenized index holds, per catalog row, the sorted distinct lower-case
words of its display text joined by single blanks; the forward index holds
one row per distinct word of a row's display text with the row's root.
Imports, label refreshes and deletes change display texts, so both indexes
are rebuilt from the catalog with plain column functions and an ``explode``;
no row ever meets another catalog row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of letters and digits of any script.
WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def words(text: str | Column) -> Column:
    """Sorted distinct lower-case words of a text; empty for NULL or blank text."""
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), WORD_SEPARATOR)
    return F.array_sort(F.array_distinct(F.filter(parts, lambda w: w != "")))


def tokenized_index(catalog: DataFrame) -> DataFrame:
    """``ConceptId`` and ``JoinedTokens`` for every catalog row with at least one word."""
    return (
        catalog.select(F.col("Id").alias("ConceptId"), words("UiDisplayText").alias("_w"))
        .filter(F.size("_w") > 0)
        .select("ConceptId", F.array_join("_w", " ").alias("JoinedTokens"))
    )


def forward_index(catalog: DataFrame) -> DataFrame:
    """One row per distinct word of each row's display text: ``Word``, ``ConceptId``, ``RootId``."""
    return catalog.select(
        F.explode(words("UiDisplayText")).alias("Word"), F.col("Id").alias("ConceptId"), "RootId"
    )


def index_drift(catalog: DataFrame, tokenized: DataFrame) -> DataFrame:
    """Catalog rows whose tokenized entry is missing or stale, and entries for no row.

    Columns ``ConceptId``, ``status`` ('missing', 'stale' or 'orphan'),
    ``indexed_tokens`` and ``current_tokens``.  Entries are compared after
    taking one entry per id.
    """
    current = tokenized_index(catalog).withColumnRenamed("JoinedTokens", "current_tokens")
    shipped = tokenized.groupBy("ConceptId").agg(F.min("JoinedTokens").alias("indexed_tokens"))
    ids = catalog.select(F.col("Id").alias("ConceptId"), F.lit(True).alias("_known"))
    joined = shipped.join(current, "ConceptId", "full_outer").join(ids, "ConceptId", "left")
    status = (
        F.when(F.col("_known").isNull(), "orphan")
        .when(F.col("indexed_tokens").isNull(), "missing")
        .when(~F.col("indexed_tokens").eqNullSafe(F.col("current_tokens")), "stale")
    )
    return joined.select("ConceptId", status.alias("status"), "indexed_tokens", "current_tokens").filter(
        F.col("status").isNotNull()
    )
