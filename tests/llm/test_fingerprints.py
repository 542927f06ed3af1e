"""Near-duplicates by fingerprints, against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from casebook.llm import fingerprints
from casebook.llm.fingerprints import GolayCode, fingerprint, fingerprint_links, similar_fingerprints
from casebook.operators.components import connected_components
from casebook.sources.scratch import scratch_tables


def _plain_fingerprint(text):
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = "".join(c.lower() if c.isascii() else c for c in text).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, near):
    """The smallest member of each value's group, by a plain search."""
    group = {}
    for start in sorted(values):
        todo = [] if start in group else [start]
        group.setdefault(start, start)
        while todo:
            one = todo.pop()
            for other in values:
                if other not in group and near(one, other):
                    group[other] = start
                    todo.append(other)
    return group


def test_every_word_is_near_one_codeword():
    code = GolayCode()
    words = np.arange(1 << 23)
    sizes = np.bincount(code.nearest(words), minlength=4096)
    assert len(sizes) == 4096 and set(sizes) == {2048}  # the code is perfect
    some = np.random.default_rng(1).choice(words, 2000)
    near = code.near(some)
    for a, b in ((0, 22), (3, 4), (7, 7)):  # words up to 2 bits apart have a codeword in common
        other = code.near(some ^ (1 << a) ^ (1 << b))
        assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(near, other))


def test_fingerprints_of_blocks_equal_those_of_the_whole(monkeypatch):
    rng = random.Random(2)
    texts = ["", "  \n", "One", "A b\tC", "Ä É é x y z", " a  b c d ", *(" ".join(rng.choice(["x", "Yy", "\n", "zzz", "é"]) for _ in range(n)) for n in range(1, 90))]
    for size in (4, 1 << 22):
        monkeypatch.setattr(fingerprints, "BLOCK_BYTES", size)
        for text in texts:
            assert fingerprint(text.encode()) & (1 << 64) - 1 == _plain_fingerprint(text), repr(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for start in list(values)[:30]:  # chains and clusters of values a few bits apart
        for _ in range(rng.randrange(30)):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
            values.add(start)
    crowd = rng.getrandbits(64)
    values |= {crowd ^ (1 << a) ^ (1 << b) for a in range(16) for b in range(16)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = _groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    prints = spark.createDataFrame([(v,) for v in signed], "print bigint").repartition(3)
    for group_rows in (4096, 12):  # with few rows allowed for a key, crowded ones take the other way
        with scratch_tables(spark) as scratch:
            links = fingerprint_links(prints, scratch, group_rows)
            assert links.count() < 40 * len(signed)
            got = {r.node: r.component for r in connected_components(links, scratch).collect()}
        assert {v: got.get(v, v) for v in signed} == want


def test_documents_with_similar_fingerprints(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(300)) for _ in range(12)]
    rows = []
    for text in base:
        words = text.split()
        for _ in range(6):
            rows.append((len(rows), " ".join(words), 1))
            words[rng.randrange(len(words))] = "changed"
    rows += [(900, None, 1), (901, "", 1), (902, " \n ", 1), (None, rows[0][1], 1), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, print int")
    got = similar_fingerprints(docs).collect()
    prints = {(i, t): _plain_fingerprint(t or "") for i, t, _ in rows}
    group = _groups(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for (i, _), p in prints.items():
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    want = sorted((str(i), f"{prints[i, t]:016x}", least[group[prints[i, t]]]) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want
    assert len(set(least.values())) < 40
    assert similar_fingerprints(docs.filter(F.lit(False))).count() == 0
