"""Periodic runs, against a plain search that tries every period."""

import random

from casebook.llm.periodic import collapse_runs


def _plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(24, 3 * period):
                runs.setdefault((start, i + period), period)
            i += 1
    return sorted((start, period, end - start) for (start, end), period in runs.items())


def _made_up_text(rng):
    words = []
    for _ in range(rng.randrange(1, 8)):
        kind = rng.random()
        if kind < 0.5:
            phrase = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 14))]
            words += (phrase * 30)[: rng.randrange(1, 120)]
        elif kind < 0.7 and words:
            start = rng.randrange(len(words))
            words += words[start : start + 60]
        else:
            words += [rng.choice("abcdefghijk") for _ in range(rng.randrange(30))]
    return words


def _check(spark, texts):
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    found = 0
    for r in collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string")).collect():
        words = [w for w in (texts[r.doc_id] or "").replace("\n", " ").replace("\x0b", " ").split(" ") if w]
        want = _plain_runs(words)
        assert [(run.start, run.period, run.length) for run in r.runs] == want
        dropped = {i for start, period, length in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(want)
    return found


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(7)
    texts = [" ".join(_made_up_text(rng)) for _ in range(800)]
    assert _check(spark, [*texts, texts[0], texts[0]]) > 500


def test_odd_texts(spark):
    phrase = "Ä b c d\n"  # no-break spaces belong to words, and case counts
    assert _check(spark, [None, "", " \n ", "x", phrase * 8, (phrase * 8).replace("b", "B", 1), "x " * 23, "x " * 24, "\x0bx" * 25]) == 3


def test_a_text_of_several_megabytes(spark):
    rng = random.Random(8)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(200_000)) + " again and again" * 200_000
    row = collapse_runs(spark.createDataFrame([(text,)], "text string"), keep=[]).first()
    run = row.runs[0]
    assert len(row.runs) == 1 and (run.period, run.length) == (3, 600_000) and len(row.collapsed.split(" ")) == 200_003
