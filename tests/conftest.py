"""Shared fixtures: one local Spark session, DuckDB over the same tables, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "vocab_concept", "vocab_relationship", "vocab_ancestor", "catalog_concept", "panel_filter",
    "query_concept_dependency", "concept_constraint", "concept_specialization_group",
    "concept_tokenized_index", "concept_forward_index", "condition_occurrence",
    "next_vocab_concept", "next_vocab_relationship", "next_vocab_ancestor", "curated_concept",
)


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="arborist-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("arborist-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.arborist.outputDir", os.path.join(scratch, "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), "" if x is None else x) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, con, sql):
    """The DataFrame and the SQL return the same columns and the same multiset of rows."""
    columns, expected = rows_of_sql(con, sql)
    assert df.columns == columns
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
