"""Reading tables with declared schemas and writing new table versions.

Tables live in one folder per data set, one Parquet file or folder per table
named ``<table>.parquet``.  Parquet cannot be updated in place, so every job
that changes tables writes a new data set folder; a set of tables written
together becomes readable only once all of them are complete: a marker is
written before the first table and a manifest after the last, and reading from a
folder that has the one but not the other is refused.  Raw folders have neither.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.sources.schemas import REQUIRED, SCHEMAS

MANIFEST = "_tables.json"
STARTED = "_started.json"

# Session setting that names the last version this session completed.
LAST_VERSION_CONF = "spark.arborist.lastVersion"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def require_complete(spark: SparkSession, location: str) -> None:
    """Raise ``ValueError`` if ``location`` is a version whose writing has not ended."""
    folder = location.rstrip("/")
    if path_exists(spark, f"{folder}/{STARTED}") and not path_exists(spark, f"{folder}/{MANIFEST}"):
        raise ValueError(f"{location} holds an unfinished version")


def last_version(spark: SparkSession) -> str | None:
    """The folder of the last version that :func:`write_tables` completed in this session."""
    return spark.conf.get(LAST_VERSION_CONF, None)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Whether a data set folder holds a Parquet table of this name."""
    return path_exists(spark, table_path(location, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check the required columns of table ``name`` and cast declared columns.

    Missing required columns raise ``ValueError``.  Declared columns are cast to
    their declared type (ANSI casts, so a value that does not cast fails the
    job); undeclared columns pass through unchanged.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in df.columns:
        if c in declared and df.schema[c].dataType != declared[c]:
            cols.append(F.col(c).cast(declared[c]).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_table(spark: SparkSession, location: str, name: str, format: str = "parquet") -> DataFrame:
    """Read one table of a data set folder and conform it to its declared schema.

    Parquet is read at ``<location>/<name>.parquet``.  Other formats are read
    at ``<location>/<name>.<format>``: ORC with its own schema, JSON with the
    declared schema, CSV by header names as text.  Nothing is inferred; the
    declared columns are then cast by name.  An unfinished version is refused.
    """
    require_complete(spark, location)
    if format == "parquet":
        df = spark.read.parquet(table_path(location, name))
        return conform(df, name) if name in SCHEMAS else df
    reader = spark.read.format(format)
    if format == "json" and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if format == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    df = reader.load(f"{location.rstrip('/')}/{name}.{format}")
    return conform(df, name) if name in SCHEMAS else df


def read_tables(
    spark: SparkSession, location: str, names: Iterable[str], format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read several tables of one data set folder, by name."""
    return {name: read_table(spark, location, name, format) for name in names}


def write_tables(tables: Mapping[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Write tables into a new data set folder and return them read back.

    Each table goes to ``<location>/<name>.parquet`` with mode ``errorifexists``,
    so an existing version is never overwritten.  Until the manifest is written
    after the last table, readers refuse the folder; then :func:`last_version`
    names it.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(name,) for name in tables], "table_name string").coalesce(1)
    names.write.mode("errorifexists").json(f"{location.rstrip('/')}/{STARTED}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(location, name))
    names.write.mode("errorifexists").json(f"{location.rstrip('/')}/{MANIFEST}")
    spark.conf.set(LAST_VERSION_CONF, location)
    return {name: spark.read.parquet(table_path(location, name)) for name in tables}


def written_tables(spark: SparkSession, location: str) -> list[str]:
    """Names of the tables of a complete version written by :func:`write_tables`."""
    rows = spark.read.json(f"{location.rstrip('/')}/{MANIFEST}").collect()
    return sorted(r["table_name"] for r in rows)
