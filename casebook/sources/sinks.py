"""Table sinks: whole tables, single partitions, and tables that new rows are merged into by key.

Only these functions trigger actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return bool(fs.exists(where))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by these functions, with its columns in order; empty if it was never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    # Partition columns come back last and with inferred types: restore the layout.
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store a query result as a Parquet table, replacing an earlier copy, and read it back.

    Reading the written table back cuts the lineage, so later steps start from
    the stored files rather than recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    return read_stored(df.sparkSession, path, df.schema)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Drop and recreate a table with the rows of ``df`` (an overwrite)."""
    return materialize(df, path, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Store ``df`` in a partitioned table, replacing the partitions that it has rows of, and read the whole table.

    All other partitions stay as they are, so loading the same rows again changes nothing.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return read_stored(df.sparkSession, path, df.schema)


# --------------------------------------------------------------------------- tables merged by key


def _current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a merged table."""
    complete = []
    for version in ("a", "b"):
        fs, marker = _file_system(spark, f"{path}/{version}/_SUCCESS")
        if fs.exists(marker):
            complete.append((fs.getFileStatus(marker).getModificationTime(), version))
    return f"{path}/{max(complete)[1]}" if complete else None


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a table kept by :func:`merge_rows`; empty if nothing was merged yet."""
    version = _current_version(spark, path)
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    same = F.lit(True)
    for key in keys:
        same &= left[key].eqNullSafe(right[key])
    return same


def merge_rows(
    rows: DataFrame, path: str, keys: Sequence[str], largest: str | None = None, start_over: bool = False
) -> DataFrame:
    """Merge ``rows``, one per key, into the table at ``path``, and return the table's current rows.

    A row takes the place of the stored row with the same keys; with ``largest``, only if its value in that column is
    not smaller.  Stored rows with other keys stay.  Merging the same rows again changes nothing.  With ``start_over``
    the table begins anew.

    The table has two versions, written in turn: the current one, and the one before it, which the next merge
    overwrites.  Storage so stays within twice the table however many merges there are, and a merge that is cut off
    leaves the current version whole.  There may be one writer at a time.  A small set of new rows is broadcast by its
    measured size, so the stored rows are then copied without a shuffle.
    """
    spark, schema = rows.sparkSession, rows.schema
    version = None if start_over else _current_version(spark, path)
    target = f"{path}/b" if _current_version(spark, path) == f"{path}/a" else f"{path}/a"
    if version is None:
        rows.write.mode("overwrite").parquet(target)
        return read_merged(spark, path, schema)
    rows = rows.persist()  # read twice below
    try:
        stored, new = spark.read.schema(schema).parquet(version), rows
        if largest:
            held = stored.select(*[F.col(k).alias(f"held_{k}") for k in keys], F.col(largest).alias("held"))
            same = F.lit(True)
            for key in keys:
                same &= F.col(key).eqNullSafe(F.col(f"held_{key}"))
            new = rows.join(held, same, "left").filter(F.col("held").isNull() | (F.col(largest) >= F.col("held"))).select(*rows.columns)
        kept = stored.join(new.select(*keys), _same_key(stored, new, keys), "left_anti")
        kept.unionByName(new).write.mode("overwrite").parquet(target)
    finally:
        rows.unpersist()
    return read_merged(spark, path, schema)
