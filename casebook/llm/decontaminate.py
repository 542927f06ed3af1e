"""Finds benchmark passages in documents by winnowing.

The minimum hash of the word grams in each sliding window is its fingerprint.  A window that a document shares
with a benchmark item has the same fingerprint in both, so joining fingerprints misses no shared window; each
joined hit is then extended to its whole window, which must match.

Spark tasks compute the fingerprints of both sides.  Documents are read with a filter of a fixed size at hand, which
holds the benchmark's fingerprints and windows as single bits.  So only windows that are probably an item's enter the
join, and a larger benchmark takes no more memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.textblocks import ALPHANUMERIC, blocks, grams, spans, words
from casebook.llm.textcolumns import add_text_columns
from casebook.sources.scratch import scratch_tables

WINDOW = 13
GRAM = 5
#: A document is contaminated if one word in so many lies in a benchmark passage.
ONE_IN = 20
#: The filter has 64 bits for each value of so many leading bits of a hash: 8 MB.
FILTER_SLOT_BITS = 20
#: Results are sent to all documents if they have at most so many stretches and items, and joined by shuffle otherwise.
BROADCAST_ENTRIES = 200_000

_WINDOWS = "windows array<struct<first: int, size: int, print: bigint, hash: bigint>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def _grams_at(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each of some positions, as :func:`grams` has them."""
    return grams(hashes[at[:, None] + np.arange(n)].ravel(), n)[::n] if len(at) else np.zeros(0, dtype=np.uint64)


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash."""
    slot = (hashes >> np.uint64(64 - FILTER_SLOT_BITS)).astype(np.int64)
    return (bits[slot] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def _window_lists(pick: Callable[[np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]):
    """Lists the windows of each text in a batch; ``pick`` yields size, positions, fingerprints and hashes of some."""

    def run(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for _, _, data, offsets in blocks(texts):
            hashes, first = words(data, offsets, ALPHANUMERIC)
            parts = [(at, np.full(len(at), size), prints, whole) for size, at, prints, whole in pick(hashes, first)]
            none = (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
            at, size, prints, whole = (np.concatenate(column) for column in zip(none, *parts))
            order = np.argsort(at, kind="stable")
            at = at[order]
            row = np.searchsorted(first, at, side="right") - 1
            fields = [
                pa.array((at - first[row]).astype(np.int32)),
                pa.array(size[order].astype(np.int32)),
                pa.array(prints[order].view(np.int64)),
                pa.array(whole[order].view(np.int64)),
            ]
            windows = pa.StructArray.from_arrays(fields, ["first", "size", "print", "hash"])
            yield [pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), windows)]

    return run


def _places(first: np.ndarray, size: int) -> np.ndarray:
    """Positions from which a text has ``size`` more words."""
    row_end = np.repeat(first[1:], np.diff(first))
    place = np.arange(len(row_end))
    return place[place + size <= row_end]


def item_windows(benchmark: DataFrame, item_column: str, text_column: str, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The distinct windows of all items: ``size`` in words, ``print``, ``hash`` and the sorted ``items`` that have it.

    An item with fewer words than a window is one window, and its own fingerprint.
    """

    def pick(hashes: np.ndarray, first: np.ndarray):
        counts = np.diff(first)
        at = _places(first, window)
        if len(at):
            yield window, at, _sliding_minimum(grams(hashes, gram), window - gram + 1)[at], _grams_at(hashes, at, window)
        for size in np.unique(counts[(counts > 0) & (counts < window)]):
            at = first[:-1][counts == size]
            whole = _grams_at(hashes, at, int(size))
            yield int(size), at, whole, whole

    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(text_column).alias("text"))
    listed = add_text_columns(items.distinct(), "text", ["item"], _WINDOWS, _window_lists(pick))
    each = listed.select("item", F.explode("windows").alias("w")).select("item", "w.size", "w.print", "w.hash")
    return each.groupBy("size", "print", "hash").agg(F.array_sort(F.collect_set("item")).alias("items"))


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each fingerprint and window hash, in 64-bit words; of the same size for every benchmark."""
    hashes = windows.select(F.explode(F.array("print", "hash")).alias("h"))
    slots = hashes.groupBy(F.shiftrightunsigned("h", 64 - FILTER_SLOT_BITS).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")
    )
    found = slots.toArrow()
    bits = np.zeros(1 << FILTER_SLOT_BITS, dtype=np.uint64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _probable_windows(docs: DataFrame, text_column: str, windows: DataFrame, window: int, gram: int) -> DataFrame:
    """Windows of the documents that pass the filter, by digest of the text."""
    sizes = sorted(row.size for row in windows.select(F.col("size").alias("size")).distinct().collect())  # 1 to ``window``
    known = docs.sparkSession.sparkContext.broadcast(_window_filter(windows))

    def pick(hashes: np.ndarray, first: np.ndarray):
        for size in sizes:
            at = _places(first, size)
            if not len(at):
                continue
            if size == window:
                prints = _sliding_minimum(grams(hashes, gram), size - gram + 1)[at]
                probable = _in_filter(known.value, prints)
                at, prints = at[probable], prints[probable]
                whole = _grams_at(hashes, at, size)
            else:
                prints = whole = grams(hashes, size)[at]
            probable = _in_filter(known.value, whole)
            yield size, at[probable], prints[probable], whole[probable]

    texts = docs.select(F.md5(text_column).alias("text_key"), F.col(text_column).alias("text"))
    listed = add_text_columns(texts, "text", ["text_key"], _WINDOWS, _window_lists(pick))
    return listed.select("text_key", F.explode("windows").alias("w")).select("text_key", "w.*")


def _word_counts(texts: pa.Array) -> Iterator[list[pa.Array]]:
    """The number of words of each text in a batch."""
    for _, _, data, offsets in blocks(texts):
        yield [pa.array(np.diff(spans(ALPHANUMERIC[data], offsets)[2]), pa.int64())]


def _stretches(hits: DataFrame) -> DataFrame:
    """Per text, the stretches of words inside found windows."""
    earlier = Window.partitionBy("text_key").orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = hits.withColumn("starts", F.when(F.col("first") <= reached, 0).otherwise(1))
    numbered = starts.withColumn("stretch", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("text_key", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("hits"))


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
    one_in: int = ONE_IN,
) -> DataFrame:
    """The columns ``keep`` of every document, with the benchmark passages found in it.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, in lower case.  Each ``window``
    consecutive words of an item are looked for; an item with fewer is looked for as a whole.  Adds ``n_words``,
    ``hits`` (first word of each stretch inside found windows, and the word after it), ``n_hit`` (words in them), ``items``
    (sorted ids of the items found; a null id is the empty string), ``items_sha256`` (of those ids joined by
    commas) and ``contaminated``: whether at least one word in ``one_in`` is hit.

    A null or empty text has no words and is never contaminated.  Items without words are never found; repeated
    items and ids count once.  With an empty benchmark nothing is found; empty documents give an empty result.
    Texts of many megabytes are searched whole.  Documents of the same text are joined once.
    A kept column with the name of a result gives way to it.
    """
    results = ("n_words", "hits", "n_hit", "items", "items_sha256", "contaminated")
    keep = [c for c in keep if c not in results]
    with scratch_tables(docs.sparkSession) as scratch:
        # A window in many items has them all; texts carry the number of that set until each has it once.
        known = scratch.keep(item_windows(benchmark, item_column, item_text_column, window, gram).withColumn("set", F.xxhash64("items")))
        probable = _probable_windows(docs, text_column, known, window, gram)
        joined = probable.join(known.drop("items"), ["size", "print", "hash"])
        hits = scratch.keep(joined.select("text_key", "first", (F.col("first") + F.col("size")).alias("last"), "set").distinct())
        sets = known.select("set", "items").dropDuplicates(["set"])
        items = hits.select("text_key", "set").distinct().join(sets, "set").groupBy("text_key")
        items = items.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = _stretches(hits.select("text_key", "first", "last").distinct()).join(items, "text_key").checkpoint()
    if (found.agg(F.sum(F.size("hits") + F.size("items"))).first()[0] or 0) <= BROADCAST_ENTRIES:
        found = F.broadcast(found)
    found = found.select(*[F.col(c).alias(f"__{c}") for c in ("text_key", "hits", "items")])
    keyed = docs.withColumn("__text_key", F.md5(text_column))
    counted = add_text_columns(keyed, text_column, [*keep, "__text_key"], "__n_words bigint", _word_counts)
    covered = F.aggregate("__hits", F.lit(0).cast("bigint"), lambda total, hit: total + hit["last"] - hit["first"])
    marked = counted.join(found, "__text_key", "left").select(
        *[F.col(f"`{c}`") for c in keep],
        F.col("__n_words").alias("n_words"),
        F.coalesce("__hits", F.array().cast("array<struct<first: int, last: int>>")).alias("hits"),
        F.coalesce(covered, F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("__items", F.array().cast("array<string>")).alias("items"),
    )
    return marked.select(
        "*",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
