"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casebook.session import checkpoint_root


class Scratch:
    """Writes intermediate results as Parquet tables, which cuts their lineage and survives lost executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root, self._count = spark, root, 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self._root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Scratch]:
    """Intermediate tables that are removed on leaving; checkpoint a result that outlives them."""
    root = f"{checkpoint_root(spark)}/casebook-{uuid.uuid4().hex}"
    try:
        yield Scratch(spark, root)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
