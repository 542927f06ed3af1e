"""Packs tokenised documents into rows of a fixed length, for training on binary token matrices.

Best-fit decreasing: the longest pieces go first, each into the row with the least room that still takes it.  A
segment tree over the amounts of free room finds that row in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
#: Tokens that are packed together; each batch ends with a few rows that are not full.
BATCH_TOKENS = 8_000_000
#: How byte-level vocabularies split texts before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """A segment tree over amounts of free room, which counts the open rows of each amount."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, count: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += count
            node >>= 1

    def least(self, needed: int) -> int:
        """The smallest free room of at least ``needed``, or -1."""
        counts, node = self.counts, needed + self.size
        if counts[node]:
            return needed
        while node > 1:
            if not node & 1 and counts[node + 1]:  # the next subtree to the right has an open row
                node += 1
                while node < self.size:
                    node = 2 * node if counts[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return -1


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of the indices of pieces, none longer than ``capacity``; no row overflows and no piece is split."""
    tree, rows = RoomTree(capacity), []
    open_rows: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tree.least(length)
        if room < 0:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if room > length:
            open_rows[room - length].append(row)
            tree.add(room - length, 1)
    return rows


def pack_tokens(
    docs: DataFrame,
    ranks: dict[bytes, int],
    end_of_text: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_tokens: int = ROW_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenise all documents and pack them into rows of ``row_tokens`` token ids.

    Every document is its token ids and ``end_of_text``.  One longer than a row is split into pieces of whole rows
    and a rest, without loss.  Returns ``tokens`` (the row of an id matrix: little-endian unsigned 32-bit numbers,
    or 16-bit if all ids fit), ``n_tokens`` (the ids before the padding with ``end_of_text``), ``segments`` (where
    each piece starts, and the end of the last: cumulative lengths), ``positions`` (the place in its document at which
    each piece starts, so position counts are reset there) and ``doc_ids``.

    A null or empty text is packed as ``end_of_text`` alone.  Repeated rows are packed each; a null id stays null; an
    empty table gives an empty result.  Other columns are ignored, whatever their names.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = np.dtype("<u2") if max([end_of_text, *ranks.values()]) < 1 << 16 else np.dtype("<u4")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def packed(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in tokens])
        pieces = -(-lengths // row_tokens)
        doc = np.repeat(np.arange(len(tokens)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * row_tokens
        size = np.minimum(lengths[doc] - start, row_tokens)
        rows = best_fit(size, row_tokens)
        matrix = np.full((len(rows), row_tokens), end_of_text, dtype=kind)
        segments, filled = [], []
        for row, members in zip(matrix, rows):
            ends = [0]
            for piece in members:
                a, n = start[piece], size[piece]
                row[ends[-1] : ends[-1] + n] = tokens[doc[piece]][a : a + n]
                ends.append(ends[-1] + int(n))
            segments.append(ends)
            filled.append(ends[-1])
        order = np.array([p for members in rows for p in members], dtype=np.int64)
        first = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([row.tobytes() for row in matrix], pa.binary()),
                pa.array(filled, pa.int32()),
                pa.array(segments, pa.list_(pa.int32())),
                pa.ListArray.from_arrays(first, pa.array(start[order], pa.int64())),
                pa.ListArray.from_arrays(first, pa.concat_arrays(ids).take(pa.array(doc[order]))),
            ],
            ["tokens", "n_tokens", "segments", "positions", "doc_ids"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        ids, tokens, held = [], [], 0
        for batch in batches:
            begin = 0
            for i, text in enumerate(batch.column(1)):
                encoded = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                tokens.append(np.append(encoded.astype(kind), kind.type(end_of_text)))
                held += len(tokens[-1])
                if held >= batch_tokens:
                    yield packed([*ids, batch.column(0).slice(begin, i + 1 - begin)], tokens)
                    ids, tokens, held, begin = [], [], 0, i + 1
            if begin < batch.num_rows:
                ids.append(batch.column(0).slice(begin))
        if tokens:
            yield packed(ids, tokens)

    schema = f"tokens binary, n_tokens int, segments array<int>, positions array<bigint>, doc_ids array<{id_type}>"
    return texts.mapInArrow(pack, schema)
