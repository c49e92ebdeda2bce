"""Loading jobs refuse malformed tables before writing anything."""

from __future__ import annotations

import os

import pytest

from arborist.plans import catalog as C
from arborist.plans import vocabulary as V
from arborist.sources.schemas import SCHEMAS

from .conftest import data_dir


def _copy(spark, src, dst, names, change=None):
    for name in names:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if change and name in change:
            df = change[name](df)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_vocabulary_load_rejects_repeated_concepts(spark, tmp_path):
    names = ("vocab_concept", "vocab_relationship", "vocab_ancestor")
    _copy(spark, data_dir("sf0.001"), str(tmp_path), names,
          {"vocab_concept": lambda df: df.unionByName(df.limit(1))})
    with pytest.raises(ValueError):
        V.load_vocabulary(spark, str(tmp_path))


def test_vocabulary_load_rejects_missing_columns(spark, tmp_path):
    names = ("vocab_concept", "vocab_relationship", "vocab_ancestor")
    _copy(spark, data_dir("sf0.001"), str(tmp_path), names,
          {"vocab_relationship": lambda df: df.drop("relationship_id")})
    with pytest.raises(ValueError):
        V.load_vocabulary(spark, str(tmp_path))


@pytest.mark.parametrize("change", ["repeat", "null"])
def test_catalog_load_rejects_bad_ids(spark, tmp_path, change):
    from pyspark.sql import functions as F

    names = [n for n in SCHEMAS if n == "catalog_concept" or n in (
        "panel_filter", "query_concept_dependency", "concept_constraint", "concept_specialization_group",
        "concept_tokenized_index", "concept_forward_index")]
    if change == "repeat":
        edit = {"catalog_concept": lambda df: df.unionByName(df.limit(1))}
    else:
        edit = {"catalog_concept": lambda df: df.withColumn(
            "Id", F.when(F.col("ParentId").isNull(), F.lit(None)).otherwise(F.col("Id")))}
    _copy(spark, data_dir("sf0.001"), str(tmp_path), names, edit)
    with pytest.raises(ValueError):
        C.load_catalog_state(spark, str(tmp_path))


def test_delete_and_export_write_complete_versions(spark, tmp_path):
    from arborist.sources.schemas import CATALOG_STATE_TABLES, DEPENDENT_TABLES
    from arborist.sources.tables import written_tables

    location = data_dir("sf0.01")
    deleted = str(tmp_path / "deleted")
    report = {r["table_name"]: r for r in C.delete_children(spark, location, output=deleted).collect()}
    assert written_tables(spark, deleted) == sorted(CATALOG_STATE_TABLES)
    for name, r in report.items():
        assert r["rows_after"] == spark.read.parquet(os.path.join(deleted, f"{name}.parquet")).count()
    exported = str(tmp_path / "exported")
    rows = C.export_subtree(spark, location, output=exported).count()
    assert written_tables(spark, exported) == sorted(("catalog_concept",) + DEPENDENT_TABLES)
    assert rows > 0
