"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pre-tokens in numpy by character class.  Each distinct pre-token of a block is then
resolved once, in two tiers: a minimal perfect hash over the vocabulary answers the pre-tokens that are tokens
themselves, and the others are merged by rank with a heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.llm.textblocks import blocks, mix, span_hashes
from casebook.llm.textcolumns import add_text_columns

#: Merged pieces that a worker remembers, at some 30 bytes each; it starts afresh when it has so many.
MEMO_PIECES = 500_000
TEXT_BLOCK_BYTES = 1 << 20

SPACE, LETTER, NUMBER, OTHER = range(4)
#: White space of the split pattern: the characters with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Endings that the split pattern takes together with an apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), dtype=np.uint8
    )
    table[list(WHITE_SPACE)] = SPACE
    return table


def pre_token_starts(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of the pre-tokens of several texts, given their code points and each text's offset.

    The split: a contraction ending; or one optional space and then a run of letters, of numbers or of other
    visible characters; or a run of white space, which leaves its last character to the word that follows.
    """
    n = len(chars)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    kind = _classes()[chars]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    run = first[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    starts = run.copy()
    blank = kind == SPACE
    # The last character of white space before a word is a piece of its own, or joins the word if it is a space.
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:n])
    starts[last] = True
    starts[last[chars[last] == 0x20] + 1] = False
    for at in np.flatnonzero((chars == 0x27) & starts):
        end = int(offsets[np.searchsorted(offsets, at, side="right")])
        tail = "".join(map(chr, chars[at + 1 : min(at + 3, end)]))
        found = next((c for c in CONTRACTIONS if tail.startswith(c)), None)
        if found:
            starts[at + 1] = False
            if at + 1 + len(found) < end:
                starts[at + 1 + len(found)] = True
    return np.flatnonzero(starts)


class PerfectHash:
    """Minimal perfect hash of 64-bit keys by displacement: one slot for each key and no slot empty.

    Keys are dealt into buckets; from the largest bucket on, a seed is sought that sends the bucket's keys to
    free slots.  A lookup reads one seed and one slot, and compares the key stored there.
    """

    def __init__(self, keys: np.ndarray) -> None:
        n = len(keys)
        if len(np.unique(keys)) != n:
            raise ValueError("the keys of a perfect hash must differ")
        self.seeds = np.zeros(max(1, n // 4), dtype=np.uint64)
        self.keys = np.zeros(n, dtype=np.uint64)
        self.slots = np.full(n, -1, dtype=np.int64)
        bucket = keys % np.uint64(len(self.seeds))
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket.astype(np.int64), minlength=len(self.seeds))
        ends = np.cumsum(sizes)
        for b in np.argsort(-sizes, kind="stable"):
            members = order[ends[b] - sizes[b] : ends[b]]
            if not len(members):
                break
            tries = np.arange(64, dtype=np.uint64)
            while True:
                slots = mix(keys[members][None, :] + tries[:, None] * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)
                ordered = np.sort(slots, axis=1)
                fits = (self.slots[slots.astype(np.int64)] < 0).all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(np.argmax(fits))
                    break
                tries += np.uint64(len(tries))
                if len(tries) < 1 << 14:
                    tries = np.arange(tries[0], tries[0] + np.uint64(2 * len(tries)), dtype=np.uint64)
            self.seeds[b] = tries[k]
            self.slots[slots[k].astype(np.int64)] = members
            self.keys[slots[k].astype(np.int64)] = keys[members]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among those given at construction, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int64)
        seed = self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)]
        slot = (mix(keys + seed * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(len(self.keys))).astype(np.int64)
        return np.where(self.keys[slot] == keys, self.slots[slot], -1)


def piece_keys(pieces: Sequence[bytes]) -> np.ndarray:
    """The keys under which pre-tokens are looked up."""
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    return span_hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


class MergedPieces:
    """The token ids of pieces merged earlier, in a few arrays sorted by the pieces' keys."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key in the arrays, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        if len(self.keys) + len(keys) > MEMO_PIECES:
            self.__init__()
        starts = np.cumsum(sizes) - sizes + len(self.ids)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])


class ByteBpe:
    """A byte-level BPE vocabulary: token bytes with their ranks, which are the token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pieces = list(ranks)
        self._ids = np.fromiter(ranks.values(), dtype=np.int64, count=len(ranks))
        self._whole = PerfectHash(piece_keys(pieces))
        self._merged = MergedPieces()
        self._decimals: list[str] = []

    def __reduce__(self):
        return ByteBpe._restore, (self.ranks, self.tokens, self._ids, self._whole)

    @classmethod
    def _restore(cls, ranks, tokens, ids, whole) -> ByteBpe:
        made = cls.__new__(cls)
        made.ranks, made.tokens, made._ids, made._whole = ranks, tokens, ids, whole
        made._merged, made._decimals = MergedPieces(), []
        return made

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a pre-token: the adjacent pair of lowest rank is merged until no pair is a token.

        The heap holds pairs as one number each (rank, start, end); ``ends`` and ``starts`` link the parts.
        """
        rank_of, n = self.ranks.get, len(piece)
        bits = n.bit_length()
        twice, mask = 2 * bits, (1 << bits) - 1
        heap = [
            (rank << twice) | (i << bits) | (i + 2)
            for i in range(n - 1)
            if (rank := rank_of(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        ends, starts = list(range(1, n + 1)), list(range(-1, n - 1))  # where the part at i ends; where the part before i starts
        while heap:
            top = heappop(heap)
            end, i = top & mask, (top >> bits) & mask
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # a part has grown or is gone since
            ends[middle] = 0
            ends[i] = end
            if end < n:
                starts[end] = i
                after = ends[end]
                if (rank := rank_of(piece[i:after])) is not None:
                    heappush(heap, (rank << twice) | (i << bits) | after)
            if i:
                before = starts[i]
                if (rank := rank_of(piece[before:end])) is not None:
                    heappush(heap, (rank << twice) | (before << bits) | end)
        out, i = [], 0
        while i < n:
            end = ends[i]
            out.append(self.ranks[piece[i:end]])
            i = end
        return out

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: the token ids of all its texts, and each text's first id (one more entry)."""
        for _, _, data, offsets in blocks(column, TEXT_BLOCK_BYTES):
            lead = (data & 0xC0) != 0x80  # the first byte of each character
            chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
            places = np.append(np.flatnonzero(lead), len(data))
            if len(places) != len(chars) + 1:
                raise ValueError("a text is not valid UTF-8")
            cuts = pre_token_starts(chars, np.searchsorted(places, offsets))
            starts = places[cuts]
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            keys, which = np.unique(span_hashes(data, starts, ends), return_inverse=True)
            sample = np.zeros(len(keys), dtype=np.int64)
            sample[which] = np.arange(len(which))
            found = self._whole.find(keys)
            # A piece's ids start at ``begins`` in one array: those of whole tokens, of earlier pieces, then of new ones.
            begins, sizes = found.copy(), np.ones(len(keys), dtype=np.int64)
            rest = np.flatnonzero(found < 0)
            at, known = self._merged.find(keys[rest])
            begins[rest[known]] = len(self._ids) + self._merged.starts[at[known]]
            sizes[rest[known]] = self._merged.sizes[at[known]]
            rest, text = rest[~known], data.tobytes()
            new, lengths = array("i"), []
            for a, b in zip(starts[sample[rest]].tolist(), ends[sample[rest]].tolist()):
                merged = self.merge(text[a:b])
                new.extend(merged)
                lengths.append(len(merged))
            new, lengths = np.array(new, dtype=np.int32), np.array(lengths, dtype=np.int64)
            flat = np.concatenate([self._ids.astype(np.int32), self._merged.ids, new])
            begins[rest], sizes[rest] = len(flat) - len(new) + np.cumsum(lengths) - lengths, lengths
            self._merged.add(keys[rest], lengths, new)
            lengths = sizes[which]
            out_ends = np.cumsum(lengths)
            shift = np.repeat(begins[which] - (out_ends - lengths), lengths)
            tokens = flat[np.arange(len(shift)) + shift] if len(shift) else np.zeros(0, dtype=np.int32)
            yield tokens, np.concatenate([[0], out_ends])[np.searchsorted(starts, offsets)]

    def decimals(self) -> list[str]:
        """Each token id in decimal digits."""
        if not self._decimals:
            self._decimals = [str(i) for i in range(len(self.tokens))]
        return self._decimals

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one token in base64 and its rank to a line.  A vocabulary has some 50,000 lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Encode every text, decode the ids again, and return the columns ``keep`` with the results.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` (of the decoded
    bytes) and, unless ``with_ids`` is off, ``token_ids``.  A null or empty text has no tokens.  Repeated rows are
    encoded each; an empty table gives an empty result.  A kept column with the name of a result gives way to it.
    """
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def encode(texts: pa.Array) -> Iterator[list[pa.Array]]:
        bpe = model.value
        decimals = bpe.decimals()
        for tokens, first in bpe.encode(texts):
            written, decoded = [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                ids = tokens[a:b].tolist()
                written.append(hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            columns = [pa.array(np.diff(first), pa.int64()), pa.array(written), pa.array(decoded)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens, pa.int32())))
            yield columns

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return add_text_columns(docs, text_column, keep, fields, encode)
