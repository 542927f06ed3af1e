"""Finds documents whose sets of word shingles are similar, exactly and without comparing all pairs.

Sets are similar if their intersection is at least a given share of their union (Jaccard).  The join has three steps:

1. Signatures.  Sizes are cut into bands.  In a band, similar sets differ in at most k shingles, so when the
   shingles are dealt into more than k parts by hash, similar sets agree in a whole part.  Each set has one signature
   per part; only sets with a common signature are compared.
2. Bitmaps.  Each set has a bitmap with the parity of its shingles per hashed position.  The bits in which two
   bitmaps differ bound the intersection from above, which rules out most pairs.
3. Intersection of the sorted shingle arrays of the pairs that are left.

In a group of sets with one signature, each is first compared with the set that shares most signatures.  Usually that
links the group.  Where it does not, the group is sorted by size, cut into tiles, and the tiles are compared with each
other, leaving out pairs that are linked already.  Of the sets that may link it to another component, a set is first
compared with the closest by bitmap; more follow until it is linked or all are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.components import connected_components
from casebook.sources.scratch import Scratch, scratch_tables
from casebook.llm.textblocks import NOT_SPACE, blocks, grams, mix, words
from casebook.llm.textcolumns import add_text_columns

#: Each band ends at so many times the size where it begins.
BAND_GROWTH = 1.5
#: Sets of one signature that are compared as one tile.
TILE_ROWS = 1024

_U = np.uint64


class Bands:
    """Size bands, with the number of parts that shingles are dealt into in each."""

    def __init__(self, percent: int, largest: int) -> None:
        self.percent = percent
        ends = [1]
        while ends[-1] < largest * 100 // percent + 1:
            ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_GROWTH)))
        self.ends = np.array(ends)
        begins = np.append(1, self.ends[:-1] + 1)
        differ = self.most_different(2 * self.ends)
        # Parts without shingles agree in unrelated sets.  Some more parts make up for the empty ones to be expected.
        spare = np.zeros(len(ends))
        for _ in range(3):
            parts = differ + 1 + spare
            empty = parts * np.exp(-begins * percent / 100 / parts)
            spare = np.where(differ > 0, np.ceil(empty + 3 * np.sqrt(empty)), 0)
        self.spare = spare.astype(np.int64)
        self.parts = differ + 1 + self.spare

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """In how many shingles two similar sets of so many shingles together can differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, sizes)


def _shingle_sets(texts: pa.Array, words_each: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the sorted distinct shingle hashes of all texts, and each text's first (one more entry).

    A text of fewer words has them all as its only shingle.
    """
    for _, _, data, offsets in blocks(texts):
        hashes, first = words(data, offsets, NOT_SPACE)
        all_grams = grams(hashes, words_each)
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = all_grams[a : b - words_each + 1] if b - a >= words_each else grams(hashes[a:b], b - a)[: b > a]
            own = np.sort(own)
            sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _describe(words_each: int, percent: int) -> Callable[[pa.Array], Iterable[list[pa.Array]]]:
    """Size, set id, bitmap and signatures of each text's set; a task gives the last two once for each set."""
    seen: set[int] = set()

    def describe(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for shingles, first in _shingle_sets(texts, words_each):
            sizes = np.diff(first)
            mixed = mix(shingles + _U(1))
            ids = mix(np.diff(np.append(_U(0), np.cumsum(mixed))[first]) + sizes.astype(_U)).view(np.int64)
            new = np.zeros(len(sizes), dtype=bool)
            for i in np.flatnonzero(sizes).tolist():
                if (key := int(ids[i])) not in seen:
                    seen.add(key)
                    new[i] = True
            rows = np.flatnonzero(new)
            bands = Bands(percent, int(sizes.max(initial=1)))
            own, next_ = bands.of(sizes[rows]), bands.of(sizes[rows] * 100 // percent)
            many = next_ - own + 1  # similar larger sets are in any of these bands
            row = np.repeat(rows, many)
            band = np.arange(len(row)) + np.repeat(own - (np.cumsum(many) - many), many)
            parts = bands.parts[band]
            begin = np.cumsum(parts) - parts
            count = sizes[row]
            entry = np.repeat(np.arange(len(row)), count)
            at = np.arange(len(entry)) + np.repeat(first[row] - (np.cumsum(count) - count), count)
            place = begin[entry] + ((mixed[at] >> _U(32)) * parts[entry].astype(_U) >> _U(32)).astype(np.int64)
            sums, filled = np.zeros(int(parts.sum()), dtype=_U), np.zeros(int(parts.sum()), dtype=bool)
            np.add.at(sums, place, shingles[at])
            filled[place] = True
            owner = np.repeat(np.arange(len(row)), parts)
            part = np.arange(len(sums)) - begin[owner]
            signatures = mix(mix(sums) + (band[owner] << 32).astype(_U) + part.astype(_U)).view(np.int64)
            empty = parts - np.bincount(owner[filled], minlength=len(row))
            use = filled | (empty > bands.spare[band])[owner]
            per_row = np.bincount(row[owner[use]], minlength=len(sizes))
            yield [
                pa.array(sizes, pa.int64()),
                pa.array(ids, mask=sizes == 0),
                pa.array(_bitmaps(shingles, first, new, bands), pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_row)), pa.int32()), pa.array(signatures[use])),
            ]

    return describe


def _bitmaps(shingles: np.ndarray, first: np.ndarray, wanted: np.ndarray, bands: Bands) -> list[bytes | None]:
    """Parity bitmaps of the wanted sets.  Their length is a power of two, so longer ones fold onto shorter ones."""
    out: list[bytes | None] = [None] * len(wanted)
    for i in np.flatnonzero(wanted).tolist():
        own = shingles[first[i] : first[i + 1]]
        bits = 1 << max(6, int(16 * bands.most_different(2 * len(own))).bit_length())
        odd = np.bincount((own & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
        out[i] = np.packbits(odd.astype(np.uint8)).tobytes()
    return out


def _fold(bitmaps: list[bytes], length: int) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, each folded to ``length`` bytes."""
    out = np.empty((len(bitmaps), length), dtype=np.uint8)
    for i, b in enumerate(bitmaps):
        out[i] = np.bitwise_xor.reduce(np.frombuffer(b, dtype=np.uint8).reshape(-1, length), axis=0)
    return out.view(_U)


def _may_be_similar(size_a: np.ndarray, size_b: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least so many shingles can be similar."""
    return differ * (100 + percent) <= (size_a + size_b) * (100 - percent)


def _compare_bitmaps(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of pairs with sizes and bitmaps, those that may be similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (batch.column(i).to_numpy() for i in (2, 3))
            differ = np.empty(len(size_a), dtype=np.int64)
            for i, (a, b) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                a, b = _fold([a, b], min(len(a), len(b)))
                differ[i] = np.bitwise_count(a ^ b).sum()
            keep = pa.array(_may_be_similar(size_a, size_b, differ, percent))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(keep) for i in (0, 1)], ["a", "b"])

    return compare


def _compare_tiles(percent: int, closest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the two tiles of each run of rows with equal keys, and gives pairs that may be similar.

    Each set is paired with the ``closest`` of each other component; ``more`` tells whether there are others.
    Rows: key of the tile pair, whether the row is of the second tile, set, component, size, bitmap.
    """

    def tile_pairs(rows: list[tuple]) -> np.ndarray:
        second = np.array([r[1] for r in rows])
        nodes, parts, sizes = (np.array([r[i] for r in rows], dtype=np.int64) for i in (2, 3, 4))
        shortest = min(len(r[5]) for r in rows)
        bitmaps = _fold([r[5] for r in rows], shortest)
        left = np.flatnonzero(~second)
        right = np.flatnonzero(second) if second.any() else left
        found = []
        for i in left.tolist():
            near = right[(parts[right] != parts[i]) & (sizes[right] * 100 >= sizes[i] * percent) & (sizes[i] * 100 >= sizes[right] * percent)]
            differ = np.bitwise_count(bitmaps[near] ^ bitmaps[i]).sum(axis=1)
            similar = _may_be_similar(sizes[near], sizes[i], differ, percent)
            near, differ = near[similar], differ[similar]
            order = np.lexsort((nodes[near], differ, parts[near]))
            near = near[order]
            place = np.arange(len(near)) - np.searchsorted(parts[near], parts[near])  # within its component
            more = np.full(len(near), (place >= closest).any())
            found.append(np.stack([np.full(len(near), nodes[i]), nodes[near], more])[:, place < closest])
        pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        pairs[:2] = np.sort(pairs[:2], axis=0)
        return np.unique(pairs, axis=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[tuple] = []
        found: list[np.ndarray] = []

        def pairs() -> pa.RecordBatch:
            a, b, more = np.unique(np.concatenate(found, axis=1), axis=1)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(more == 1)], ["a", "b", "more"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if run and row[0] != run[0][0]:
                    found.append(tile_pairs(run))
                    run = []
                run.append(row)
            if found:
                yield pairs()
        if run:
            found.append(tile_pairs(run))
            yield pairs()

    return compare


def _intersect(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of pairs with their sorted shingles, those that are similar."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), dtype=_U) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common * 100 >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    return intersect


def near_duplicates(
    docs: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups documents that are linked by similar sets of word shingles.

    Words stand between white space and are compared in lower case (A to Z).  A document's set holds its distinct
    runs of ``words_each`` words; one with fewer words has them all as its only shingle.  Two documents are linked if
    the intersection of their sets is at least ``percent`` percent of the union, and groups are all documents that
    links reach.  No link between different sets is missed; copies of a set are compared once.

    Returns one row per row of ``docs``: the id column, ``doc_key`` (a hash of id and text), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``keeps`` (true for one document of each group, that of the
    smallest id).  Null and empty texts have no shingles, are linked with nothing and are kept.  A null id never names
    a group that has others.  Rows that repeat id and text are one document, kept or not together.  An empty table
    gives an empty result.  Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("doc_key", F.xxhash64("id", "text")).withColumn("text_key", F.xxhash64("text"))
    fields = "size bigint, node bigint, bitmap binary, signatures array<bigint>"
    with scratch_tables(docs.sparkSession) as scratch:
        sets = add_text_columns(texts, "text", ["id", "doc_key", "text_key"], fields, _describe(words_each, percent))
        sets = scratch.keep(sets)
        groups = _signature_groups(sets, scratch)
        known = sets.filter("bitmap is not null").groupBy("node").agg(F.first("size").alias("size"), F.first("bitmap").alias("bitmap"), F.min("text_key").alias("text_key"))
        known = scratch.keep(known.join(groups.select("node").distinct(), "node", "left_semi"))

        links = _verified(_pairs_with_centre(groups), known, texts, scratch, words_each, percent)
        parts = connected_components(links, scratch)
        closest, compared = 2, []
        while True:
            tiles = _open_tiles(groups, parts, known, scratch).repartition("key").sortWithinPartitions("key")
            pairs = scratch.keep(tiles.mapInArrow(_compare_tiles(percent, closest), "a bigint, b bigint, more boolean"))
            if pairs.isEmpty():
                break
            fresh = pairs.select("a", "b").distinct()
            for earlier in compared:
                fresh = fresh.join(earlier, ["a", "b"], "left_anti")
            if not fresh.isEmpty():
                compared.append(pairs.select("a", "b").distinct())
                new = _verified(fresh, known, texts, scratch, words_each, percent, compared=True)
                if not new.isEmpty():
                    joined = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
                    parts = connected_components(joined.unionByName(new), scratch)
            if pairs.filter("more").isEmpty():
                break
            closest *= 64

        sets = sets.select("id", "doc_key", "size", "node").join(parts, "node", "left")
        # Documents without shingles are groups of their own.
        sets = sets.withColumn("group", F.coalesce("component", "node"))
        first = F.min(F.struct(F.col("id").isNull(), "id", "doc_key"))
        least = sets.filter("group is not null").groupBy("group").agg(first.alias("least"))
        result = sets.join(least, "group", "left").select(
            F.col("id").alias(id_column),
            "doc_key",
            F.col("size").alias("n_shingles"),
            F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
            (F.col("group").isNull() | (F.col("doc_key") == F.col("least.doc_key"))).alias("keeps"),
        )
        return result.checkpoint()


def _signature_groups(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``signature`` and ``node`` of all signatures that several sets have."""
    by_node = Window.partitionBy("signature").orderBy("node")
    rows = sets.select("node", F.explode("signatures").alias("signature"))
    rows = rows.select("signature", "node", F.lag("node").over(by_node).alias("before"), F.first("node").over(by_node).alias("first"))
    # A group is all its sets but the first, with the first beside them.
    rows = scratch.keep(rows.filter("node <> first and node <> before").select("signature", "node", "first"))
    return scratch.keep(
        rows.select("signature", "node").unionByName(rows.select("signature", F.col("first").alias("node")).distinct())
    )


def _pairs_with_centre(groups: DataFrame) -> DataFrame:
    """Each set with the one of its signature group whose signatures most sets share."""
    sizes = groups.groupBy("signature").agg(F.count("*").alias("n"))
    weights = groups.join(sizes, "signature").groupBy("node").agg(F.sum("n").alias("weight"))
    centres = groups.join(weights, "node").groupBy("signature").agg(F.max(F.struct("weight", "node")).alias("centre"))
    pairs = groups.join(centres, "signature").select("node", F.col("centre.node").alias("centre")).filter("node <> centre")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _beside(pairs: DataFrame, known: DataFrame, columns: list[Column]) -> DataFrame:
    """Pairs with columns of both sets, those of ``a`` first."""
    names = [f"c{i}" for i in range(len(columns))]
    for side in ("b", "a"):
        own = known.select(F.col("node").alias(side), *[c.alias(f"{n}_{side}") for c, n in zip(columns, names)])
        pairs = pairs.join(own, side)
    return pairs.select("a", "b", *[f"{n}_{side}" for n in names for side in ("a", "b")])


def _verified(
    pairs: DataFrame, known: DataFrame, texts: DataFrame, scratch: Scratch, words_each: int, percent: int, compared: bool = False
) -> DataFrame:
    """The pairs whose sets are similar, by bitmap unless that is ``compared`` already, and then by intersection."""
    if not compared:
        both = _beside(pairs, known, [F.col("size"), F.col("bitmap")])
        pairs = scratch.keep(both.mapInArrow(_compare_bitmaps(percent), "a bigint, b bigint"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = scratch.keep(known.join(wanted, "node", "left_semi").select("text_key"))

    done: set[int] = set()

    def arrays(column: pa.Array) -> Iterator[list[pa.Array]]:
        for shingles, first in _shingle_sets(column, words_each):
            sums = np.diff(np.append(_U(0), np.cumsum(mix(shingles + _U(1))))[first])
            ids = mix(sums + np.diff(first).astype(_U)).view(np.int64)
            keep = []
            for i, key in enumerate(ids.tolist()):
                keep.append(None if key in done else shingles[first[i] : first[i + 1]].tobytes())
                done.add(key)
            yield [pa.array(ids), pa.array(keep, pa.binary())]

    found = texts.select("text", "text_key").join(wanted, "text_key", "left_semi")
    found = add_text_columns(found, "text", [], "node bigint, shingles binary", arrays)
    found = found.filter("shingles is not null").groupBy("node").agg(F.first("shingles").alias("shingles"))
    both = _beside(pairs, scratch.keep(found), [F.col("shingles")])
    return scratch.keep(both.mapInArrow(_intersect(percent), "a bigint, b bigint"))


def _open_tiles(groups: DataFrame, parts: DataFrame, known: DataFrame, scratch: Scratch) -> DataFrame:
    """Signature groups of three sets or more that links don't join yet, as pairs of tiles to compare."""
    rows = groups.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    same_sets = [F.count("*").alias("n"), F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y")]
    apart = rows.groupBy("signature").agg(*same_sets, F.min("part").alias("low"), F.max("part").alias("high"))
    # Many signatures have the same sets; such groups are compared once.
    apart = apart.filter("n > 2 and low <> high").groupBy("n", "x", "y").agg(F.min("signature").alias("signature"))
    rows = rows.join(apart.select("signature", "n"), "signature").join(known, "node")
    place = F.row_number().over(Window.partitionBy("signature").orderBy("size", "node")) - 1
    rows = rows.withColumn("tile", F.floor(place / TILE_ROWS).cast("int")).withColumn("tiles", F.ceil(F.col("n") / TILE_ROWS).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    key = F.xxhash64("signature", F.least("tile", "other"), F.greatest("tile", "other"))
    second = F.col("tile") > F.col("other")
    return scratch.keep(rows.select(key.alias("key"), second.alias("second"), "node", "part", "size", "bitmap"))
