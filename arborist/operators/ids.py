"""Ordered unique identifiers, generated in parallel.

Each call picks a 20-hex-digit prefix (from ``seed``, or at random) and
appends a 12-hex-digit counter, laid out as a lower-case GUID
(8-4-4-4-12).  Ids of one call are unique and ascend as text in generation
order.  Generation is one ``range`` and one projection: no shuffle, and each
task formats its own slice of the counter.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COUNTER_DIGITS = 12


def _prefix(seed: int | str | None) -> str:
    if seed is None:
        digits = secrets.token_hex(10)
    else:
        digits = hashlib.sha256(str(seed).encode()).hexdigest()[:20]
    return f"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-"


def generate_ids(spark: SparkSession, count: int | None, seed: int | str | None = None) -> DataFrame:
    """``count`` unique ids in column ``id``, sorted; none for NULL, zero or negative counts."""
    n = count if count is not None and count > 0 else 0
    counter = F.lpad(F.lower(F.hex("id")), _COUNTER_DIGITS, "0")
    return (
        spark.range(n)
        .select(F.concat(F.lit(_prefix(seed)), counter).alias("id"))
        .sortWithinPartitions("id")
    )
