"""Removes repeated runs of lines from documents, by a suffix array over the lines' ids.

Every line is a symbol.  Prefix doubling ranks the suffixes of all documents by their first 1, 2, 4, 8 ... lines:
a rank for twice as many lines comes from the ranks of the two halves.  Suffixes of equal rank form an interval with
that common prefix, so an interval of several suffixes is a run of lines that repeats; the longest runs are unions
of such intervals.  A suffix that no other shares drops out, so each step works on fewer rows.

A run of short lines counts by its characters in all, so its ends can be too short to count alone.  They are found by
the shortest runs of enough characters from each line on and up to each line: every longer run is made up of such.

Long lines are cut behind their longer sentences, and each part counts as a line.  So a passage is found too where it
stands within other lines in each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.scratch import scratch_tables

MIN_CHARS = 40
#: Where lines end: behind a line break that no blank line follows (blank lines stay with the line before them), and
#: behind a sentence of 40 characters or more.  It depends on the text close by alone, so copies are cut alike.
LINE_END = r"(?<=\n)(?![ \t\r]*(?:\n|\z))|(?<=[.!?] )(?=\S)(?<=[^.!?\n]{40}[.!?] )"


def _without_end(text: Column) -> Column:
    return F.rtrim(text, F.lit(" \t\r\n"))


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once, each with the number of such lines that sort before it."""
    counts = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("at").alias("first")).filter("n > 1")
    counts = counts.withColumn("range", F.shiftright("line", 52))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("in_range"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(ranges, "range").select(
        "line", "first", (F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("rank")
    )


def _runs_of_short_lines(ranked: DataFrame, min_chars: int) -> DataFrame:
    """Later copies of the shortest runs of three lines or more with ``min_chars`` characters, from or up to each line.

    Lines of one character at least make such a run in ``min_chars`` lines, so only lines this close are looked at.
    """
    order = Window.partitionBy("at.id", "at.doc").orderBy("at.place")
    place = F.col("at.place")
    short = F.col("chars") + F.max("chars").over(order.rangeBetween(1, 1)) < min_chars
    near = ranked.select("at", "rank", "chars", short.alias("short"))
    near = near.withColumn("near", F.max("short").over(order.rangeBetween(-min_chars, min_chars))).filter("near")
    line = F.struct(place.alias("place"), "rank", "chars")
    near = near.select(
        "at",
        F.collect_list(line).over(order.rangeBetween(0, min_chars)).alias("on"),
        F.reverse(F.collect_list(line).over(order.rangeBetween(-min_chars, 0))).alias("back"),
    )

    def shortest(lines: str, step: int) -> Column:
        unbroken = F.filter(lines, lambda x, i: x.place == place + step * i)
        none = F.struct(F.lit(0).cast("bigint").alias("chars"), F.lit(0).alias("lines"), F.lit(step).cast("bigint").alias("text"))
        return F.aggregate(
            unbroken,
            none,
            lambda run, x: F.when(run.chars >= min_chars, run).otherwise(
                F.struct((run.chars + x.chars).alias("chars"), (run.lines + 1).alias("lines"), F.xxhash64(run.text, x["rank"]).alias("text"))
            ),
        )

    runs = near.select("at", F.explode(F.array(
        F.struct(F.lit(0).alias("back"), shortest("on", 1).alias("run")), F.struct(F.lit(1).alias("back"), shortest("back", -1).alias("run"))
    )).alias("r")).select("at", "r.back", "r.run.*").filter((F.col("chars") >= min_chars) & (F.col("lines") > 2))
    first = runs.groupBy("text").agg(F.min("at").alias("first"))
    start = F.when(F.col("back") == 1, place - F.col("lines") + 1).otherwise(place)
    later = runs.join(first, "text").filter("at <> first")
    return later.select(F.col("at.doc").alias("doc"), start.alias("start"), (start + F.col("lines")).alias("end"))


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """All documents, with the later copies of repeated runs of lines taken out of their texts.

    The copy in the document of the smallest id stays.  Every repeated run of ``min_chars`` characters or more is removed,
    and no shorter one.  Lines are compared without trailing white space, and so are parts of
    lines that end with a sentence of 40 characters or more.  Adds ``removed_lines``, the number of lines and such
    parts taken out, in place of a column of that name; all other columns stay.  Null and empty texts stay as they
    are.  Rows that repeat both id and text are treated alike: what an earlier document holds goes from each of them.
    An empty table gives an empty result.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        key = F.xxhash64(F.col(id_column), F.col(text_column))
        lines = docs.select(
            F.struct(F.col(id_column).alias("id"), key.alias("doc")).alias("of"),
            F.posexplode(F.split(text_column, LINE_END)).alias("place", "line"),
        ).select(
            F.struct("of.id", "of.doc", "place").alias("at"),
            F.xxhash64(_without_end(F.col("line"))).alias("line"),
            F.length(_without_end(F.col("line"))).cast("bigint").alias("chars"),
        )
        lines = scratch.keep(lines)  # splitting the texts is the largest part of the work
        ranked = lines.join(_first_ranks(lines), "line").select("at", "rank", "first", "chars")
        ranked = scratch.keep(ranked)
        runs, span = [_runs_of_short_lines(ranked, min_chars)], 1
        while True:
            runs.append(
                ranked.filter((F.col("at") != F.col("first")) & (F.col("chars") >= min_chars)).select(
                    F.col("at.doc").alias("doc"), F.col("at.place").alias("start"), (F.col("at.place") + span).alias("end")
                )
            )
            ahead = Window.partitionBy("at.id", "at.doc").orderBy("at.place").rangeBetween(span, span)
            pairs = ranked.select(
                "at", "rank", F.max("rank").over(ahead).alias("next"), (F.col("chars") + F.max("chars").over(ahead)).alias("chars")
            ).filter("next is not null")
            pairs = scratch.keep(pairs)
            groups = pairs.groupBy("rank", "next").agg(F.count("*").alias("n"), F.min("at").alias("first"))
            before = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
            groups = groups.withColumn("new", F.col("rank") + F.coalesce(F.sum("n").over(before), F.lit(0))).filter("n > 1")
            groups = scratch.keep(groups)
            if groups.isEmpty():
                break
            ranked = scratch.keep(pairs.join(groups, ["rank", "next"]).select("at", F.col("new").alias("rank"), "first", "chars"))
            span *= 2
        found = runs[0]
        for more in runs[1:]:
            found = found.unionByName(more)
        # Overlapping runs of a document become one.
        earlier = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        found = found.groupBy("doc", "start").agg(F.max("end").alias("end"))
        found = found.withColumn("opens", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)))
        running = Window.partitionBy("doc").orderBy("start")
        found = found.withColumn("run", F.sum(F.col("opens").cast("int")).over(running))
        found = found.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        removed = found.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("start", "end")).alias("__runs")).checkpoint()
    lines_of = F.split(text_column, LINE_END)
    kept = F.array_join(F.filter(lines_of, lambda _, i: ~F.exists("__runs", lambda run: (i >= run.start) & (i < run.end))), "")
    # What stood before a removed end is the end now.
    kept = F.when(F.array_max("__runs.end") == F.size(lines_of), _without_end(kept)).otherwise(kept)
    gone = F.aggregate("__runs", F.lit(0), lambda total, run: total + (run.end - run.start))
    text = F.when(F.col("__runs").isNull(), F.col(text_column)).otherwise(kept)
    columns = [text.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return (
        docs.withColumn("__key", key)
        .join(removed, F.col("__key") == F.col("__doc"), "left")
        .select(*columns, F.coalesce(gone, F.lit(0)).alias("removed_lines"))
    )
