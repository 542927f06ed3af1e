"""Deals documents into shards of near-equal row counts that all have the mixture of sources of the whole.

Proportional stratified interleaving: each source's rows are shuffled by a seeded hash and ranked; a row's
fractional rank (rank over the source's row count, shifted by less than one rank) then places it among the rows of all
sources, and equal cuts of that order are the shards.  Each shard so takes its share of every source, up to one row.  The
shift is drawn for each source, which spreads sources of few rows over all shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranks are counted within this many ranges and added up over the ranges, so no source is ranked in one task.
RANGES = 4096


def _ranked(rows: DataFrame, within: list[str], range_column: str, order: list[Column], name: str) -> DataFrame:
    """Adds the rank (from 0) of each row within the columns ``within``, by range and then ``order``.

    Only the counts per range are summed up in order; rows are sorted within their own range.
    """
    keys = [*within, range_column]
    before = Window.partitionBy(*within).orderBy(range_column).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*within)
    counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("__n"))
        .select(
            *[F.col(k).alias(f"__{k}") for k in keys],
            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
            F.sum("__n").over(whole).alias(f"{name}_of"),
        )
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = None
    for k in keys:
        one = F.col(k).eqNullSafe(F.col(f"__{k}"))
        same = one if same is None else same & one
    return (
        rows.withColumn("__place", place)
        .join(counts, same)
        .withColumn(name, F.col("__place") + F.col("__before"))
        .drop("__place", "__before", *[f"__{k}" for k in keys])
    )


def source_shift(seed: int, source_column: str) -> Column:
    """A number from 0 to 1, drawn for each source."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit("shift"), source_column), F.lit(1 << 40)) + 0.5) / (1 << 40)


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """Give every row a shard (from 0) and a gapless slot within it.

    Returns the id column, ``source``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and
    ``slot``.  Row counts of shards differ by one at most.  The result depends on the rows and the seed alone, not on
    their order or partitions.  A null source is a source of its own; a null text has size 16 and a null checksum;
    repeated rows are dealt as separate rows; fewer rows than shards leave the last shards empty.  Other columns are
    ignored, whatever their names.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.col(text_column).cast("binary")).alias("text_crc32"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), F.col("id"), F.col("source"), F.col("text_crc32")))
    ties = [F.col("id"), F.col("text_crc32"), F.col("size")]
    rows = rows.withColumn("part", F.pmod(F.shiftright("shuffled", 20), F.lit(RANGES)))
    rows = _ranked(rows, ["source"], "part", [F.col("shuffled"), *ties], "rank")
    fraction = (F.col("rank") + source_shift(seed, "source")) / F.col("rank_of")
    rows = rows.withColumn("fraction", fraction).withColumn("part", F.floor(F.col("fraction") * RANGES))
    rows = rows.withColumn("all", F.lit(0))
    rows = _ranked(rows, ["all"], "part", [F.col("fraction"), F.xxhash64(F.lit(seed), "source"), F.col("source"), *ties], "position")
    # Shard s holds the positions from ceil(s * n / shards) on.
    shard = F.floor(F.expr(f"position * {shards} div position_of"))
    start = F.expr(f"(shard * position_of + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_column), "source", "size", "text_crc32", "shard", (F.col("position") - start).alias("slot")
    )
