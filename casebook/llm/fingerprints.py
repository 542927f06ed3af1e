"""Near-duplicate documents by SimHash fingerprints, matched by fuzzy hashing with the binary Golay code.

A document's 64-bit fingerprint takes the majority of its shingles' hashes in every bit.  Documents are linked if their
fingerprints differ in 4 bits at most.  To find such pairs without comparing all, a fingerprint is cut into three
segments, of which two then have 2 differing bits together at most: either one agrees and the other differs in up to 2
bits, or both differ in up to 1.

The Golay code places 4,096 codewords so that every 23-bit word is within 3 bits of exactly one.  A segment's keys are
the codewords within 4 bits of it, about five.  Segments that differ in 2 bits have a word between them, 1 bit from each,
whose codeword is a key of both.  Fingerprints are joined on such keys and then compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.textcolumns import add_text_columns
from casebook.operators.components import connected_components
from casebook.sources.scratch import Scratch, scratch_tables

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints that differ in more bits are not linked.  The segments and keys below are made for this number.
MAX_BITS = 4
#: First bit and bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the Golay code of length 23.
GENERATOR = 0b110001110101
#: Fingerprints of one key that are compared with each other in memory.
GROUP_ROWS = 4096
#: Text whose words are held at once.
BLOCK_BYTES = 1 << 22

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


# --------------------------------------------------------------------------- fingerprints


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of ``size`` words, repeats included; of the whole text if it has fewer words.

    ASCII letters are lower-cased and words joined by one space.  A long text is taken in blocks.
    """
    carried: list[bytes] = []
    place, found = 0, False
    while place < len(text):
        cut = _WHITE_SPACE.search(text, place + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        words = carried + text[place:end].lower().split()
        place = end
        last = end == len(text)
        if len(words) < size and not (last and words and not found):
            carried = words
            continue
        count = min(size, len(words))
        joined = b" ".join(words)
        ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
        starts = [0, *[e + 1 for e in ends[:-1]]]
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[count - 1 :])], dtype=np.uint64)
        found = True
        carried = words[len(words) - size + 1 :] if size > 1 else []


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: a bit is 1 if it is set in over half of the shingles' hashes; 0 without words."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, size):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def compute(texts: pa.Array) -> Iterator[list[pa.Array]]:
        texts = texts.cast(pa.large_binary())
        yield [pa.array([fingerprint(t.as_py() or b"", size) for t in texts], pa.int64())]

    return compute


# --------------------------------------------------------------------------- keys


class GolayCode:
    """The perfect binary Golay code: the nearest codewords of 23-bit words, by syndrome."""

    def __init__(self) -> None:
        syndrome = []
        for bit in range(23):
            rest = 1 << bit
            for high in range(22, 10, -1):
                if rest >> high & 1:
                    rest ^= GENERATOR << (high - 11)
            syndrome.append(rest)
        self.syndrome = np.array(syndrome, dtype=np.int64)
        #: The bits to change for each syndrome: every pattern of up to 3 bits has its own.
        self.errors = np.zeros(2048, dtype=np.int64)
        for count in (1, 2, 3):
            for bits in combinations(range(23), count):
                self.errors[np.bitwise_xor.reduce(self.syndrome[list(bits)])] = sum(1 << b for b in bits)

    def nearest(self, words: np.ndarray, syndromes: np.ndarray | None = None) -> np.ndarray:
        """Number (0 to 4095) of the codeword within 3 bits of each word."""
        if syndromes is None:
            syndromes = self.syndromes(words)
        return (words ^ self.errors[syndromes]) >> 11

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), dtype=np.int64)
        for bit in range(23):
            out ^= (words >> bit & 1) * self.syndrome[bit]
        return out

    def near(self, words: np.ndarray) -> np.ndarray:
        """For each word, the numbers of all codewords within 4 bits, in order; places left over hold -1."""
        flips = np.concatenate([[0], 1 << np.arange(23)])
        changed = words[:, None] ^ flips
        syndromes = self.syndromes(words)[:, None] ^ np.concatenate([[0], self.syndrome])
        numbers = np.sort(self.nearest(changed, syndromes), axis=1)
        numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = -1
        return numbers


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All keys of each fingerprint.  A key is made of its kind, and a segment or codeword from two segments each."""
    code = GolayCode()
    for batch in batches:
        prints = batch.column(0).to_numpy()
        parts = [prints.view(np.uint64) >> np.uint64(start) & np.uint64((1 << bits) - 1) for start, bits in SEGMENTS]
        parts = [p.astype(np.int64) for p in parts]
        near = [code.near(p) for p in parts]
        nearest = [code.nearest(p) for p in parts]
        kind = 0
        for a, b in ((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)):
            both = [(parts[a][:, None] << 12, near[b])]  # a agrees, b differs in up to 2 bits
            if a < b:  # both differ in up to 1 bit: the nearest codeword of one side is near the other
                both += [(nearest[a][:, None] << 12, near[b]), (nearest[b][:, None], near[a])]
            for i, (one, other) in enumerate(both):
                kept = other >= 0
                if i == 2:  # the first segment's codeword stands first here too; one key is made above already
                    kept &= other != nearest[a][:, None]
                    other = other << 12
                key = (one | other | (kind + min(i, 1) << 40))[kept]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.repeat(prints, kept.sum(axis=1)))], ["key", "print"])
            kind += 2


# --------------------------------------------------------------------------- links


def _differ_little(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS  # of signed numbers, it would count the absolute value


def spanning_links(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all links do, but fewer than there are fingerprints."""
    links = []
    while len(prints):
        reached, prints = prints[:1], prints[1:]
        while len(reached) and len(prints):
            some, reached = reached[:32], reached[32:]
            linked = _differ_little(some[:, None], prints)
            hit = linked.any(axis=0)
            if hit.any():
                links.append((prints[hit], some[linked[:, hit].argmax(axis=0)]))
                reached, prints = np.concatenate([reached, prints[hit]]), prints[~hit]
    return links


def _group_links(keys: np.ndarray, prints: np.ndarray, small: int = 8) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within groups of equal keys, given in order of the keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    for i in np.flatnonzero(sizes > small):
        yield from spanning_links(prints[starts[i] : starts[i] + sizes[i]])
    few = np.repeat(sizes <= small, sizes)
    keys, prints = keys[few], prints[few]
    for apart in range(1, small):
        pair = (keys[apart:] == keys[:-apart]) & _differ_little(prints[apart:], prints[:-apart])
        yield prints[apart:][pair], prints[:-apart][pair]


def _linker(group_rows: int):
    """Links from rows in order of their keys; a fingerprint of a key with over ``group_rows`` rows gets a null link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(found):
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def crowded(prints: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64())], ["a", "b"])

        keys, prints, full = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            if full is not None:
                same = int(np.searchsorted(keys, full, side="right"))
                if same:
                    yield crowded(prints[:same])
                    keys, prints = keys[same:], prints[same:]
                if not len(keys):
                    continue
                full = None
            last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
            yield from links(_group_links(keys[:last], prints[:last]))
            keys, prints = keys[last:], prints[last:]
            if len(keys) > group_rows:
                yield crowded(prints)
                full, keys, prints = keys[-1], keys[:0], prints[:0]
        yield from links(_group_links(keys, prints))

    return run


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every value within 2 bits of each fingerprint."""
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    two = np.array([a | b for a, b in combinations(one, 2)], dtype=np.uint64)
    flips = np.concatenate([[np.uint64(0)], one, two]).view(np.int64)
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for some in np.array_split(prints, len(prints) // 100 + 1):
            values = (some[:, None] ^ flips).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.repeat(some, len(flips)))], ["middle", "print"])


def fingerprint_links(prints: DataFrame, scratch: Scratch, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect the same distinct fingerprints (column ``print``) as all pairs within 4 bits.

    Fingerprints of a key that more than ``group_rows`` share are linked in another exact way: two fingerprints within
    4 bits have a value between them that is within 2 bits of both, and all that share such a value are linked.  No
    value has more than 2,081 fingerprints around it, so no group is large there.
    """
    keys = prints.mapInArrow(_keys, "key bigint, print bigint").repartition("key").sortWithinPartitions("key")
    found = scratch.keep(keys.mapInArrow(_linker(group_rows), "a bigint, b bigint").distinct())
    links, crowded = found.filter("b is not null"), found.filter("b is null").select("a")
    if not crowded.isEmpty():
        around = crowded.mapInArrow(_between, "middle bigint, print bigint")
        previous = F.lag("print").over(Window.partitionBy("middle").orderBy("print"))
        chained = around.select(F.col("print").alias("a"), previous.alias("b")).filter("b is not null").distinct()
        links = links.unionByName(chained)
    return links


def similar_fingerprints(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """The id column of every document, its ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected by fingerprints that differ in 4 bits at most.  A null, empty or blank text has the fingerprint
    0 and is linked like any other.  Repeated rows are returned each; a null id belongs to a group but doesn't name it.
    Very long texts are hashed in blocks, whole.  An empty table gives an empty result; other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        hashed = add_text_columns(
            docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", ["id"], "print bigint", _fingerprints(shingle_words)
        )
        hashed = scratch.keep(hashed)
        prints = scratch.keep(hashed.groupBy("print").agg(F.min("id").alias("first")))
        groups = connected_components(fingerprint_links(prints.select("print"), scratch, group_rows), scratch)
        named = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("group"))
        named = scratch.keep(named)
        least = named.groupBy("group").agg(F.min("first").alias("component_id"))
        # Stored, so that adaptive execution can split a fingerprint that very many documents have.
        named = scratch.keep(named.join(least, "group").select("print", "component_id"))
        digits = F.lpad(F.lower(F.hex("print")), 16, "0")
        return hashed.join(named, "print").select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id").checkpoint()
