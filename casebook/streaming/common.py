"""Shared pieces of the streaming jobs: table sources, run-to-completion, and tables kept current by key.

Jobs read a table folder (or a single Parquet file) as a file stream under
the declared schema.  Incrementally updated results are merged into a stored
table of one row per key: each micro-batch replaces the rows whose keys it
changed.  A batch that is replayed after a failure replaces them by the same
rows again, so every batch counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.session import checkpoint_path, output_path
from casebook.sources.sinks import merge_rows, read_merged
from casebook.sources.tables import schema_of, table_path

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream under its declared schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs_status(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A table stored as one file: watch its folder for that file name only.
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to local disk instead of holding it on the heap."""
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def run_available(writer) -> None:
    """Start a query that processes everything available now, then wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_stream(
    spark: SparkSession,
    rows: DataFrame,
    job: str,
    data_dir: str,
    keys: Sequence[str],
    schema: str,
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Run a streaming aggregate over all available input and merge its changed rows into the job's table.

    ``finish`` completes each micro-batch of changed rows.  The table has one row per key and is returned as it then
    stands.  A stream without progress, such as after a lost checkpoint, begins with an empty table.
    """
    table, fields = output_path(spark, job, data_dir), StructType.fromDDL(schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = finish(batch).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        merge_rows(changed, table, keys, start_over=batch_id == 0)

    run_available(
        rows.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path(spark, job, data_dir))
    )
    return read_merged(spark, table, fields)
