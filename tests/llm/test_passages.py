"""Similar documents, repeated lines and benchmark passages, each against a plain search over all rows."""

import hashlib
import random
import re

import pytest

from casebook.llm.decontaminate import item_windows, mark_contaminated
from casebook.llm.near_duplicates import near_duplicates
from casebook.llm.repeated_lines import remove_repeated_lines

SCHEMA = "doc_id bigint, text string, n_shingles string, hits int"


def _texts(seed: int) -> list[tuple]:
    """Made-up documents: exact and near copies, shared passages, nulls, short texts, repeated rows and ids."""
    rng = random.Random(seed)
    word = lambda: rng.choice("Abc de fgh ij klm no pq rst uvw xyz é ü 12 345".split()) + str(rng.randrange(40))
    base = [[word() for _ in range(rng.choice((3, 9, 30, 120, 400)))] for _ in range(12)]
    texts = []
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 2, 5))):
            words[rng.randrange(len(words))] = word()
        if rng.random() < 0.3:
            words += rng.choice(base)
        texts.append("".join(w + rng.choice((" ", " ", " ", " ", "\n", ". ")) for w in words))
    texts += ["", None, "  \n ", "one", "ONE", "two words", texts[0], "\n\n" + texts[1]]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", "x", 0), (None, texts[5], "x", 0), (7, "another text of an id", "x", 0)]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.mark.parametrize(("words_each", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words_each, percent):
    rows = _texts(1)
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i : i + words_each]) for i in range(max(1, len(w) - words_each + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None]
    want = sorted((str(r[0]), len(s), str(min(ids(g), default=None)) if s else str(r[0])) for r, s, g in zip(rows, sets, group))
    result = near_duplicates(spark.createDataFrame(rows, SCHEMA), words_each, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in result) == want
    kept = {r.doc_key for r in result if r.keeps}
    assert len(kept) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_similar_sets_of_distant_sizes_are_linked(spark):
    words = [f"w{i}" for i in range(40)]
    sizes = [(9, 12), (9, 18), (20, 40)]
    rows = [(10 * i + j, " ".join(f"{i}{w}" for w in words[:n])) for i, pair in enumerate(sizes) for j, n in enumerate(pair)]
    result = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words_each=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in result} == {i: i // 10 * 10 for i, _ in rows}


def test_later_copies_of_lines_go(spark):
    long, other = "a line of more than forty characters, made up here", "another line of more than forty characters, too"
    rows = [
        (1, f"{long}\n\nshort\n{other}", "x", 0),
        (2, f"first\n{long}  \n\nshort\nlast", "x", 0),
        (3, "short\nshort\n\n", "x", 0),
        (4, long, "x", 0),
        (5, None, "x", 0),
        (6, "", "x", 0),
        (7, f"{other}\nown\n{other}", "x", 0),
        (8, "ten chars.\nten again.\nten to go.\nten as end\nten chars!\nten more..\nten in all\nten at end", "x", 0),
        (9, "ten chars.\nten again.\nten to go.\nten as end\nten chars!\nten more..\nten in all\nten at end\nnew", "x", 0),
    ]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: (rows[0][1], 0),
        2: ("first\nlast", 2),
        3: (rows[2][1], 0),
        4: ("", 1),
        5: (None, 0),
        6: ("", 0),
        7: ("own", 2),
        8: (rows[7][1], 0),
        9: ("new", 8),
    }
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_within_lines_go(spark):
    first = "Nobody had seen the lighthouse keeper since the storm of the week before. "
    more = "His boat lay on the beach with a broken mast and two torn sails! Who could tell what had happened out there in the dark? "
    rows = [
        (1, f"This is how it begins {first}{more}And so on.", "x", 0),
        (2, f"A longer line that ends in the middle {first}{more}Other words follow.\nLast line", "x", 0),
        (3, f"{first}\n{more}", "x", 0),
    ]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: rows[0][1],
        2: f"A longer line that ends in the middle {first}Other words follow.\nLast line",
        3: first.rstrip(),
    }


@pytest.mark.parametrize("small_enough_to_send", [True, False])
def test_passages_equal_those_of_a_plain_search(spark, monkeypatch, small_enough_to_send):
    if not small_enough_to_send:
        monkeypatch.setattr("casebook.llm.decontaminate.BROADCAST_ENTRIES", -1)
    rows, rng = _texts(2), random.Random(3)
    items = [(i, " ".join((rows[i][1] or "").split()[k : k + n])) for i, k, n in ((0, 2, 20), (1, 0, 14), (2, 1, 3), (5, 0, 60), (9, 0, 13))]
    items += [(9, items[0][1]), (20, None), (21, "..."), (22, "never in any text"), (None, items[1][1])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall(_lower(text))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add("" if item is None else str(item))
    want = []
    for doc, text, *_ in rows:
        w, hit, found = word.findall(_lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (k := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[k]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((str(doc), len(w), len(hit), sorted(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = mark_contaminated(docs, benchmark, keep=docs.columns).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.items_sha256, r.contaminated) for r in got) == sorted(want)
    assert not mark_contaminated(docs, benchmark.limit(0)).filter("contaminated or n_hit > 0").count()
    assert mark_contaminated(docs.limit(0), benchmark).count() == 0


def test_repeated_items_give_their_windows_once(spark):
    items = [(1, "an item that is repeated")] * 200 + [(i, f"item {i}") for i in range(2, 30)] + [(None, "Item 2"), (None, None), (3, "")]
    windows = item_windows(spark.createDataFrame(items, "item_id bigint, text string"), "item_id", "text").collect()
    assert sorted((w["size"], w["items"]) for w in windows) == sorted([(5, ["1"]), (2, ["", "2"]), *[(2, [str(i)]) for i in range(3, 30)]])


def test_passages_in_a_text_of_several_megabytes(spark):
    passage = " ".join(f"passage{i}" for i in range(20))
    filler = " ".join(f"w{i}" for i in range(400_000))
    docs = spark.createDataFrame([(1, f"... {filler} {passage}! {filler} {passage}"), (2, "é"), (3, " ?! ")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, [tuple(h) for h in r.hits], r.n_hit, r.contaminated) for r in mark_contaminated(docs, benchmark).collect()}
    assert got == {1: (800_040, [(400_000, 400_020), (800_020, 800_040)], 40, False), 2: (1, [], 0, False), 3: (0, [], 0, False)}


def test_short_lines_count_together(spark):
    a, b, c = "a" * 70, "b" * 7, "c" * 7
    rows = [(1, "\n".join(["x" * 50, a, b, c, "y" * 50]), "x", 0), (2, "\n".join([a, b, c, "z" * 50]), "x", 0), (3, "\n".join([b, c, "w" * 50]), "x", 0)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "z" * 50, 3: rows[2][1]}


def test_removed_lines_equal_those_of_a_plain_search(spark):
    rng = random.Random(11)
    alphabet = [c * n for c, n in zip("abcdefghijkl", (1, 2, 3, 5, 9, 13, 19, 20, 21, 39, 40, 60))]
    docs = [[rng.choice(alphabet[: rng.randrange(3, 13)]) for _ in range(rng.randrange(1, 26))] for _ in range(60)]
    earlier: set[tuple] = set()  # every run of lines that starts earlier, in order of documents and lines
    want = {}
    for i, lines in enumerate(docs):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(map(len, run)) >= 40 and run in earlier:
                    gone.update(range(start, end))
            earlier.update(tuple(lines[start:end]) for end in range(start + 1, len(lines) + 1))
        want[i] = len(gone), "\n".join(line for k, line in enumerate(lines) if k not in gone)
    rows = [(i, "\n".join(lines), "x", 0) for i, lines in enumerate(docs)]
    got = {r.doc_id: (r.removed_lines, r.text.rstrip("\n")) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == want
