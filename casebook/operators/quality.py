"""Generic data-quality audits over any DataFrame.

Each audit is a single aggregate (or a filter) over the whole table, and
returns its findings as a DataFrame, so audits compose with the rest of a plan
and never collect a table to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casebook.functions.text import is_placeholder


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark type name, row count, NULL count and the longest text (strings only)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.max(F.length(f.name)).alias(f"_l{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
                (F.col(f"_l{i}") if isinstance(f.dataType, StringType) else F.lit(None)).cast("int").alias("max_length"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.col("_rows").alias("row_count"), F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count", "null_count", "max_length"
    )


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Second and later copies of repeated rows, with ``copy_no`` 2..n (NULL equals NULL).

    Most rows have no copy, so counting before the shuffle would only hold every
    row of an input split in memory.  Rows are shuffled first and numbered in
    sorted order, which spills to disk where memory is short.
    """
    cols = list(cols or df.columns)
    copies = Window.partitionBy(*cols).orderBy(cols[0])
    return df.select(*cols, F.row_number().over(copies).alias("copy_no")).filter(F.col("copy_no") >= 2)


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Value combinations occurring more than once, with their number of ``copies``."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULLs, blank strings and 'null' text (strings only), and their total."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"_b{i}"))
            aggs.append(F.count_if(F.lower(F.trim(c)) == "null").alias(f"_t{i}"))
    one = df.agg(*aggs)

    def stat(prefix, i, f):
        return F.col(f"{prefix}{i}") if isinstance(f.dataType, StringType) else F.lit(0)

    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
                stat("_b", i, f).cast("bigint").alias("blank_count"),
                stat("_t", i, f).cast("bigint").alias("null_text_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = one.select(F.inline(rows))
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "null_count",
        "blank_count",
        "null_text_count",
        (F.col("null_count") + F.col("blank_count") + F.col("null_text_count")).alias("total_missing"),
    )


def missing_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows holding a missing-value placeholder in any of ``cols``, unchanged."""
    cond = None
    for c in cols:
        cond = is_placeholder(c) if cond is None else cond | is_placeholder(c)
    return df.filter(cond)


def value_bounds(df: DataFrame, table_name: str, column_name: str, value) -> DataFrame:
    """Minimum, maximum and distinct count of a date expression, and its NULL count."""
    v = df.select(value.alias("v"))
    return v.agg(
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.count_distinct("v").alias("distinct_values"),
        F.count_if(F.col("v").isNull()).cast("bigint").alias("null_count"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        "min_value",
        "max_value",
        "distinct_values",
        "null_count",
    )


def table_grain(df: DataFrame, table_name: str, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Rows beside distinct key counts (a NULL key part excludes the row) and distinct whole rows."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*df.columns)).alias("distinct_rows")]
    for i, key in enumerate(keys):
        aggs.append(F.count_distinct(*[F.col(k) for k in key]).alias(f"_k{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(",".join(key)).alias("key_columns"), F.col(f"_k{i}").alias("distinct_keys")) for i, key in enumerate(keys)]
    )
    return one.select("rows", "distinct_rows", F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "key_columns", "rows", "distinct_keys", "distinct_rows"
    )


def category_values(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Distinct stored values of each column with their frequencies (NULL is its own value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return (
        df.select(F.explode(pairs).alias("p"))
        .groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows")
    )


def key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys on each side and how many occur on both."""
    lk = left.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct().withColumn("l", F.lit(True))
    rk = right.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct().withColumn("r", F.lit(True))
    both = lk.join(rk, "k", "full")
    agg = both.agg(
        F.count_if(F.col("l").isNotNull()).alias("left_keys"),
        F.count_if(F.col("r").isNotNull()).alias("right_keys"),
        F.count_if(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("matched"),
    )
    return agg.select(
        *[F.col(c).cast("bigint") for c in ("left_keys", "right_keys", "matched")],
    )
