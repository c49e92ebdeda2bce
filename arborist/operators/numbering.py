"""Gap-free global row numbers in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by a global ``orderBy``,
stored with a checkpoint so that partition boundaries stay fixed, and then
numbered as (rows in earlier partitions) + (position in own partition).  Only
one count per partition is aggregated, a table whose size is bounded by the
number of partitions, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_id") -> DataFrame:
    """Add ``name``, numbering rows 1..n without gaps in the order given."""
    ordered = materialize(df.orderBy(*order), ordered=True)
    positioned = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", _POSITION_BITS)
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = positioned.join(F.broadcast(offsets), "_part").withColumn(
        name,
        F.col("_offset") + (F.col("_mid") - F.shiftleft("_part", _POSITION_BITS)) + F.lit(1),
    )
    return numbered.drop("_mid", "_part", "_offset")
