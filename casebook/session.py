"""Session helpers: a local session for development and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "casebook.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app: str = "casebook", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(source: str) -> str:
    """A short stable tag for an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if "://" not in source else (
        hashlib.sha1(source.encode()).hexdigest()[:12]
    )


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: ``casebook.output.dir`` or the warehouse."""
    return (_conf(spark, OUTPUT_DIR_KEY) or f"{_warehouse(spark)}/casebook").rstrip("/")


def output_path(spark: SparkSession, table: str, source: str) -> str:
    """Location of an output table derived from the tables under ``source``."""
    return f"{output_root(spark)}/{source_tag(source)}/{table}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    When the setting is absent (a development session) a folder under the
    warehouse is used and registered as the session's checkpoint directory.
    """
    root = _conf(spark, CHECKPOINT_DIR_KEY)
    if not root:
        root = f"{_warehouse(spark)}/casebook_checkpoints"
    root = root.rstrip("/")
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint location of one streaming job over one input location and one output folder.

    The key covers the output folder too: a checkpoint records what was
    already written, so it is only valid together with the outputs it wrote.
    """
    key = source_tag(f"{os.path.abspath(source) if '://' not in source else source}|{output_root(spark)}")
    return f"{checkpoint_root(spark)}/{key}/{job}"
