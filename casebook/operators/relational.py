"""Reusable relational operators built from DataFrame calls.

Each returns a DataFrame (or a Column for aggregate expressions) and adds no
action: the plan stays lazy and Catalyst optimises it with the rest of the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a single take-ordered step, no full sort)."""
    return df.orderBy(*order).limit(k)


def ranked_top(df: DataFrame, measure: str, key: str, k: int, position: str = "position") -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties to the smaller ``key``), numbered from 1."""
    order = [F.col(measure).desc(), F.col(key).asc()]
    # The window runs over the k rows that survive the limit.
    return top_k(df, order, k).withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest in their group; ties are kept.

    The group maximum is a partially aggregated ``groupBy``, joined back on
    (keys, measure), so a huge group is never windowed in one task.
    """
    best = df.groupBy(*keys).agg(F.max(measure).alias(measure))
    return df.join(best, [*keys, measure], "left_semi")


def dense_rank_desc(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Dense rank of every row by ``measure``, largest first, over the whole DataFrame.

    Ranks are computed over the distinct values of ``measure`` (far fewer than
    rows: distinct counts of n events number at most about sqrt(2n)) and
    joined back, instead of sorting every row in a single window partition.
    """
    values = df.select(measure).distinct()
    ranked = values.withColumn(name, F.row_number().over(Window.orderBy(F.col(measure).desc())).cast("int"))
    return df.join(ranked, measure)


def expand_series(start: Column, stop: Column, step: Column | None = None) -> Column:
    """One output row per value from ``start`` to ``stop`` inclusive (integers, dates or months).

    Empty when ``stop`` is before ``start``, instead of counting down.
    """
    seq = F.sequence(start, stop) if step is None else F.sequence(start, stop, step)
    return F.explode(F.when(start <= stop, seq).otherwise(F.array()))


def ordered_string_agg(value: Column, order: Sequence[Column], sep: str, distinct: bool = False) -> Column:
    """Aggregate: ``value`` of every row, NULLs skipped, sorted by ``order``, joined by ``sep``."""
    entry = F.when(value.isNotNull(), F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v")))
    collected = F.collect_set(entry) if distinct else F.collect_list(entry)
    return F.array_join(F.transform(F.array_sort(collected), lambda e: e["_v"]), sep)


def surrogate_key(df: DataFrame, parent: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number every row, duplicates included, from 1 within ``parent`` by ``order``.

    Identical rows are first collapsed into one row with a copy count (a
    partial aggregate), the window runs over distinct rows only, and copies
    are expanded back into consecutive numbers.  ``parent`` and ``order``
    together must cover every column of ``df``.
    """
    cols = list(dict.fromkeys([*parent, *order]))
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*parent).orderBy(*order)
    first = F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_copies") + 1
    numbered = copies.withColumn("_first", first)
    return numbered.select(
        *cols,
        F.explode(F.sequence(F.col("_first").cast("int"), (F.col("_first") + F.col("_copies") - 1).cast("int"))).alias(name),
    )


def update_where(df: DataFrame, cond: Column, values: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on the rows matching ``cond``; other rows keep their values."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})
