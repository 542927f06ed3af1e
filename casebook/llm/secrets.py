"""Finds credentials in texts: by their known forms, and by automata inferred from labelled credentials.

Grammar inference: the labelled credentials of a kind form a prefix tree of characters, whose states are merged
wherever the ways they go on are statistically compatible.  The resulting probabilistic automaton gives any string a
likelihood.  Long mixed strings in the texts are candidates; one that such an automaton explains far better than
chance and than an automaton of ordinary strings does is reported too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.textcolumns import add_text_columns

#: Known forms: kind, pattern, the group whose length counts, and its least length.  Letters of the first are of either case.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: The hex form with its least length: runs are maximal either way, and short ones are passed over faster.
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be credentials of other forms: long, with a digit and a letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
INFERRED = "inferred"
#: Labelled credentials per kind, and ordinary strings, that the automata are inferred from.
EXAMPLES = 400
#: Examples are first chosen in so many parts, so that no task ranks all strings of a kind.
EXAMPLE_PARTS = 16
#: How far the log-likelihood under a credential's automaton must exceed both that under the ordinary one and that of
#: letters and digits drawn at random.
LEAST_MARGIN = 4.0
_RANDOM = -math.log(36)


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.05) -> None:
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.visits: list[int] = [0]
        self.ends: list[int] = [0]
        self.steps: list[dict[str, list[int]]] = [{}]  # by character: next state and how often it was taken
        for string in strings:
            state = 0
            self.visits[0] += 1
            for c in string:
                if c not in self.steps[state]:
                    self.steps[state][c] = [len(self.visits), 0]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.steps.append({})
                step = self.steps[state][c]
                step[1] += 1
                state = step[0]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_all()

    def _merge_all(self) -> None:
        """Keep a core of distinct states; each state next to it joins a compatible one or enters the core."""
        core = [0]
        while True:
            edge = [(s, c) for s in core for c, (to, _) in self.steps[s].items() if to not in core]
            if not edge:
                return
            source, c = max(edge, key=lambda e: (self.steps[e[0]][e[1]][1], e[1]))
            state = self.steps[source][c][0]
            for known in core:
                if self._alike(known, state):
                    self.steps[source][c][0] = known
                    self._fold(known, state)
                    break
            else:
                core.append(state)

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return n > 0 < m and abs(a / n - b / m) > self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.steps[a].keys() | self.steps[b].keys():
                to_a, taken_a = self.steps[a].get(c, (None, 0))
                to_b, taken_b = self.steps[b].get(c, (None, 0))
                if self._differ(taken_a, n, taken_b, m):
                    return False
                if to_a is not None and to_b is not None:
                    todo.append((to_a, to_b))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree below ``state`` to the automaton from ``into`` on."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for c, (to, taken) in self.steps[state].items():
                if c in self.steps[into]:
                    self.steps[into][c][1] += taken
                    todo.append((self.steps[into][c][0], to))
                else:
                    self.steps[into][c] = [to, taken]

    def log_likelihood(self, string: str) -> float:
        """Log-probability of the string; a step that no example took has a small one."""
        total, state = 0.0, 0
        for c in string:
            step = self.steps[state].get(c)
            if step is None:
                total -= math.log(64 * (self.visits[state] + 1))
                state = 0
            else:
                total += math.log((step[1] + 0.1) / (self.visits[state] + 1))
                state = step[0]
        return total + math.log((self.ends[state] + 0.1) / (self.visits[state] + 1))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``FORMS``, end) of the credentials of known form, in order."""
    found = []
    for i, (kind, pattern, group, least) in enumerate(FORMS):
        if kind == "assign" and "=" not in text and ":" not in text or kind == "access" and "AKIA" not in text:
            continue
        if kind == "hex":
            pattern = _LONG_HEX
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), i, m.end()))
    return sorted(found)


def _candidates(text: str) -> Iterator[re.Match]:
    for m in CANDIDATE.finditer(text):
        string = m.group()
        if not string.isalpha() and any(map(str.isdigit, string)) and any(map(str.isalpha, string)):
            yield m


def credential_examples(docs: DataFrame, text_column: str = "text", examples: int = EXAMPLES) -> dict[str, list[str]]:
    """Up to ``examples`` different credentials of each known form, and as many ordinary long strings.

    The forms serve as labels.  All texts are searched for them; of more strings, those of least hash are taken.
    Ordinary strings have the kind "plain".
    """

    def pick(texts: pa.Array) -> Iterator[list[pa.Array]]:
        kinds, strings = [], []
        for text in texts.to_pylist():
            text = text or ""
            own = []
            for start, i, end in known_spans(text):
                kind, pattern, group, _ = FORMS[i]
                own.append((kind, pattern.match(text, start).group(group)))
            own += [("plain", w) for w in set(re.findall(r"[A-Za-z0-9+/_=-]{12,}", text)) if w.isalpha()]
            kinds.append([k for k, _ in own])
            strings.append([s for _, s in own])
        yield [pa.array(kinds, pa.list_(pa.string())), pa.array(strings, pa.list_(pa.string()))]

    found = add_text_columns(docs, text_column, [], "kinds array<string>, strings array<string>", pick)
    found = found.select(F.explode(F.arrays_zip("kinds", "strings")).alias("x")).select("x.kinds", "x.strings").distinct()
    found = found.withColumn("hash", F.xxhash64("strings"))
    for part in ([F.pmod("hash", F.lit(EXAMPLE_PARTS))], []):
        place = F.row_number().over(Window.partitionBy("kinds", *part).orderBy("hash", "strings"))
        found = found.withColumn("place", place).filter(F.col("place") <= examples).drop("place")
    out: dict[str, list[str]] = {}
    for row in found.collect():
        out.setdefault(row.kinds, []).append(row.strings)
    return out


def find_secrets(
    docs: DataFrame,
    labelled: dict[str, Sequence[str]],
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    least_margin: float = LEAST_MARGIN,
) -> DataFrame:
    """The columns ``keep`` of every document, with the credentials found in its text.

    ``labelled`` has example credentials by kind, and ordinary strings under "plain"; with no examples of credentials
    only known forms are found.  Adds ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the known spans as
    ``spans`` writes them) and ``spans``: every span as kind:start:end, in order and joined by commas, in characters
    from 0 with the end exclusive.  Strings that only the automata tell have the kind "inferred"; they never overlap
    spans of known forms.  A null text is empty and has no spans.  Repeated rows are searched each; an empty table
    gives an empty result.  A kept column with the name of a result gives way to it.
    """
    automata = [Automaton(sorted(strings)) for kind, strings in sorted(labelled.items()) if kind != "plain" and strings]
    plain = Automaton(sorted(labelled.get("plain", ())))
    model = docs.sparkSession.sparkContext.broadcast((automata, plain))
    names = [f[0] for f in FORMS]

    def search(texts: pa.Array) -> Iterator[list[pa.Array]]:
        automata, plain = model.value
        counts: dict[str, list[int]] = defaultdict(list)
        digests, written = [], []
        for value in texts:
            text = value.as_py() or ""
            base = known_spans(text)
            more = []
            for m in _candidates(text) if automata else ():
                if any(start < m.end() and m.start() < end for start, _, end in base):
                    continue
                string = m.group()
                other = max(plain.log_likelihood(string), _RANDOM * len(string))
                if max(a.log_likelihood(string) for a in automata) - other >= least_margin:
                    more.append((m.start(), len(names), m.end()))
            for i, name in enumerate(names):
                counts[name].append(sum(kind == i for _, kind, _ in base))
            as_text = [",".join(f"{(*names, INFERRED)[k]}:{a}:{b}" for a, k, b in spans) for spans in (base, sorted(base + more))]
            digests.append(hashlib.sha256(as_text[0].encode()).hexdigest())
            written.append(as_text[1])
        yield [*(pa.array(counts[n], pa.int64()) for n in names), pa.array(digests, pa.string()), pa.array(written, pa.string())]

    fields = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return add_text_columns(docs, text_column, keep, fields, search)
