"""Fill-in-the-middle examples, against a plain version with a regular expression."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm.infilling import WaveletMatrix, fill_in_middle, restore_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(doc_id, text):
    tokens = TOKEN.findall(text or "")
    h = [int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rank_counts_each_value():
    values = np.random.default_rng(5).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(values, 3)
    places = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for v in range(8):
        assert matrix.rank(v, places).tolist() == [int((values[:p] == v).sum()) for p in places]


def test_examples_equal_a_plain_version_and_restore(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "a<P>b", "x <", "> y", "<S", " ", "日本 語", "é́ ü", "𝄞 𝄞𝄞  "]
    texts += ["".join(rng.choice(["a", "é", "語", "𝄞", " ", "\n", "\x0b", "<", "P>", "S", ">"]) for _ in range(rng.randrange(60))) for _ in range(600)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "null id", "kept"), (9, "again 9", "kept"), (9, "again 9", "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    got = fill_in_middle(docs).withColumn("restored", restore_text(F.col("text"), F.col("form"))).collect()
    key = lambda r: tuple(map(repr, r))
    assert sorted(((r.doc_id, r.units, r.form, r.prefix_chars, r.middle_chars, r.text) for r in got), key=key) == sorted(((i, *_plain(i, t)) for i, t, _ in rows), key=key)
    assert sorted(((r.doc_id, r.restored) for r in got), key=key) == sorted(((i, t) for i, t, _ in rows), key=key)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", ["word ", "w" * 2000])
def test_a_text_of_several_megabytes(spark, unit):
    text = (unit * (4_000_000 // len(unit))).strip()
    row = fill_in_middle(spark.createDataFrame([(3, text), (4, text)], "doc_id int, text string"), percent=100).collect()
    for r in row:
        parts = re.fullmatch(r"<S>(.*)<P>(.*)<M>(.*)|<P>(.*)<S>(.*)<M>(.*)", r.text).groups()
        assert sum(len(p) for p in parts if p) == len(text) and r.units == (800_000 if " " in unit else 1)
