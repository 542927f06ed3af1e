"""Byte-level BPE against the library that defined the vocabulary format, and packing as an exact round trip."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from casebook.llm.byte_bpe import ByteBpe, PerfectHash, encode_texts, read_ranks
from casebook.llm.packing import SPLIT_PATTERN, RoomTree, best_fit, pack_tokens

# Made up for the test: contractions, runs of white space, marks beyond the basic plane, control characters.
TEXTS = [
    "", None, " ", "a", "don't we'll 's's ''s x'sb", "tabs\t\tand  spaces \n\n end \n", "12 34½ ²", "naïve Ünïcode 漢字 𝒳😀 ‍",
    "\x00\x1c\x85 odd", "same", "same", "word " * 3000, "ab" * 5000, "_-*/&&& !!'s",
]
END = 50256


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens int")


def test_ids_equal_the_library(docs, ranks, library):
    rows = {r.doc_id: r for r in encode_texts(docs, ranks, keep=docs.columns).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert rows[i].token_ids == ids and rows[i].n_tokens == len(ids) and rows[i].text == text
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table_has_no_tokens(docs, ranks):
    assert encode_texts(docs.limit(0), ranks).count() == 0
    assert pack_tokens(docs.limit(0), ranks, END).count() == 0


def test_perfect_hash_has_a_slot_for_each_key_and_none_for_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 2000).astype(np.uint64)
    table = PerfectHash(keys)
    assert (table.find(keys) == np.arange(2000)).all() and sorted(table.slots) == list(range(2000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_merge_of_unmergeable_bytes():
    assert ByteBpe({b"a": 0, b"b": 1, b"ab": 2}).merge(b"abba") == [2, 1, 0]


def test_best_fit_takes_the_tightest_row():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    rows = best_fit(lengths, 100)
    assert sorted(i for r in rows for i in r) == list(range(500))
    assert all(lengths[r].sum() <= 100 for r in rows)
    # Brute force over all rows for each piece.
    room: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in room if r >= n]
        room.remove(min(fits)) if fits else None
        room.append((min(fits) if fits else 100) - n)
    assert len(rows) == len(room)
    tree = RoomTree(8)
    tree.add(5, 1)
    assert (tree.least(5), tree.least(2), tree.least(6)) == (5, 5, -1)


def test_packing_loses_nothing(docs, ranks, library):
    pieces: dict[int, list] = {}
    for row in pack_tokens(docs, ranks, END, row_tokens=64, batch_tokens=3000).collect():
        ids = np.frombuffer(row.tokens, dtype="<u2")
        assert len(ids) == 64 and row.segments[-1] == row.n_tokens and (ids[row.n_tokens :] == END).all()
        for doc, place, a, b in zip(row.doc_ids, row.positions, row.segments, row.segments[1:]):
            pieces.setdefault(doc, []).append((place, ids[a:b].tolist()))
    for i, text in enumerate(TEXTS):
        whole = [t for _, part in sorted(pieces[i]) for t in part]
        assert whole == [*library.encode_ordinary(text or ""), END]
