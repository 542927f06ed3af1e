"""Adds columns that numpy code computes from a text column, batch by batch inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_text_columns(
    docs: DataFrame,
    text_column: str,
    keep: Sequence[str],
    fields: str,
    compute: Callable[[pa.Array], Iterable[Sequence[pa.Array]]],
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and new ``fields`` (as DDL), which ``compute`` makes from the texts.

    ``compute`` takes the texts of a batch and yields the new columns for some rows at a time, in order.  A new
    field takes the place of a kept column of its name.
    """
    added = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in added.names]
    position = keep.index(text_column) if text_column in keep else len(keep)
    columns = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    if position == len(keep):
        columns.append(F.col(f"`{text_column}`").alias("text"))
    read = docs.select(*columns)
    kept = [f"kept_{i}" for i in range(len(keep))]
    new = [f"new_{i}" for i in range(len(added))]
    schema = StructType(read.schema.fields[: len(keep)])
    for name, field in zip(new, added):
        schema = schema.add(name, field.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for arrays in compute(batch.column(position)):
                rows = len(arrays[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, rows) for i in range(len(kept))] + list(arrays), kept + new
                )
                row += rows
            pa.default_memory_pool().release_unused()  # a worker is kept for later tasks, and its free memory with it

    made = read.mapInArrow(run, schema)
    return made.select(
        *[F.col(a).alias(b) for a, b in zip(kept, keep)], *[F.col(a).alias(b) for a, b in zip(new, added.names)]
    )
