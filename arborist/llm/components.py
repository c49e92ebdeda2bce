"""Connected components of a link table, with the smallest node as the name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (``u``, ``v``) with ``m``, the least of ``u`` and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and ``component``.

    ``links`` has two columns of comparable ids; their names do not matter, and
    rows with a null or with the same id twice link nothing.  Each round hangs
    every node's larger neighbours, then its smaller ones, under the smallest
    neighbour, until all components are stars.  The number of rounds grows with
    the logarithm of the longest chain.  A node with very many links is only
    ever reduced to a minimum and joined, never gathered.
    """
    first, second = links.columns
    pairs = links.select(F.col(first).alias("u"), F.col(second).alias("v")).filter("u != v")
    edges = materialize(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _smallest_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = _smallest_neighbour(larger)
        edges = materialize(
            lower.select("u", F.col("m").alias("v"))
            .unionByName(lower.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
