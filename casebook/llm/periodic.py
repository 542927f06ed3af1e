"""Finds periodic runs of words, such as a phrase that a text repeats over and over, by way of a grammar.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols, which makes a grammar of the word sequences.  A
run lies across the boundary between the two halves of the smallest symbol that holds it.  So each symbol is searched
once, for the runs across its boundary, and what is found there holds wherever the symbol stands.  Runs found in part
from several symbols are merged.

In a run, every word lies in a stretch of words that the text repeats.  Words outside repeated stretches can't be part
of a run and are left out of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.llm.textblocks import NOT_SPACE, blocks, grams, mix, span_hashes, spans
from casebook.llm.textcolumns import add_text_columns

#: A run has at least so many words, and at least so many times its period.
MIN_WORDS = 24
MIN_PERIODS = 3
#: A run of 24 words or more repeats at least 16 of them one period later.
STRETCH = 16
#: Each side of a boundary that could hold half a run repeats at least 4 words there.
ANCHOR = 4

_U = np.uint64


def _equal_ahead(words: np.ndarray, i: int, j: int, limit: int) -> int:
    """How many words from ``i`` and from ``j`` on agree, up to ``limit``."""
    done, step = 0, 64
    while done < limit:
        n = min(step, limit - done)
        differ = words[i + done : i + done + n] != words[j + done : j + done + n]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + n, step * 4
    return limit


def _equal_behind(words: np.ndarray, i: int, j: int, limit: int) -> int:
    """How many words before ``i`` and before ``j`` agree, up to ``limit``."""
    done, step = 0, 64
    while done < limit:
        n = min(step, limit - done)
        differ = (words[i - done - n : i - done] != words[j - done - n : j - done])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + n, step * 4
    return limit


def runs_across(words: np.ndarray, anchors: np.ndarray, low: int, middle: int, high: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) within ``low`` to ``high`` that lie across ``middle``.

    ``anchors`` has a hash of the 4 words from each position.  One side of the boundary holds half of the run or more,
    so the 4 words next to the boundary there stand one period away too; only such distances are tried.
    """
    found: list[tuple[int, int, int]] = []
    longest = (high - low) // MIN_PERIODS
    for behind in (False, True):
        at = middle - ANCHOR if behind else middle
        if at < low or at + ANCHOR > high:
            continue
        if behind:
            from_ = max(low, at - longest)
            periods = (at - from_) - np.flatnonzero(anchors[from_:at] == anchors[at])[::-1]
        else:
            periods = np.flatnonzero(anchors[at + 1 : min(high - ANCHOR, at + longest) + 1] == anchors[at]) + 1
        while len(periods):
            period, periods = int(periods[0]), periods[1:]
            left = middle - period if behind else middle
            start = left - _equal_behind(words, left, left + period, left - low)
            end = left + period + _equal_ahead(words, left, left + period, high - left - period)
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append((start, end, period))
                # Multiples of the period give the same run as long as they stay within it.
                inside = (middle - periods > start) if behind else (middle + periods < end)
                periods = periods[~(inside & (periods % period == 0))]
    return found


class Grammar:
    """Re-Pair over several word sequences, with the runs across the boundary of every symbol.

    Each round replaces all pairs that occur repeatedly and are more frequent than the pairs they overlap with, which
    takes few rounds and treats copies of a passage alike.
    """

    def __init__(self, words: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.words, self.anchors = words, anchors
        self.runs: list[np.ndarray] = []
        lengths = ends - starts
        self.part = np.repeat(np.arange(len(starts)), lengths)
        self.at = np.arange(len(self.part)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        self.size = np.ones(len(self.at), dtype=np.int64)
        self.symbol = np.unique(words[self.at], return_inverse=True)[1].astype(np.int64)
        while self._replace_pairs():
            pass
        self._join_rest()

    def _replace_pairs(self) -> bool:
        if len(self.symbol) < 2:
            return False
        count = int(self.symbol.max()) + 1
        pair = self.symbol[:-1] * count + self.symbol[1:]
        pair[self.part[1:] != self.part[:-1]] = -1
        kinds, kind, often = np.unique(pair, return_inverse=True, return_counts=True)
        often[(often < 2) | (kinds < 0)] = 0
        order = np.empty(len(kinds), dtype=np.int64)
        order[np.argsort(often, kind="stable")] = np.arange(1, len(kinds) + 1)
        weight = np.where(often > 0, order, 0)[kind]
        padded = np.concatenate([[0], weight, [0]])
        chosen = (weight > 0) & (weight >= padded[:-2]) & (weight >= padded[2:])
        # Only equal pairs can be chosen next to each other, as in "a a a a": every second one is taken.
        places = np.flatnonzero(chosen)
        if not len(places):
            return False
        opens = np.append(True, np.diff(places) > 1)
        first = places[opens][np.cumsum(opens) - 1]
        places = places[(places - first) % 2 == 0]
        made, which = np.unique(kind[places], return_inverse=True)
        self._search(places, which, len(made))
        self.symbol[places] = count + which
        self.size[places] += self.size[places + 1]
        kept = np.ones(len(self.symbol), dtype=bool)
        kept[places + 1] = False
        self.symbol, self.size, self.at, self.part = (x[kept] for x in (self.symbol, self.size, self.at, self.part))
        self.symbol = np.unique(self.symbol, return_inverse=True)[1].astype(np.int64)
        return True

    def _search(self, places: np.ndarray, which: np.ndarray, made: int) -> None:
        """Find the runs across each new symbol's boundary, and place them wherever the symbol stands."""
        whole = self.size[places] + self.size[places + 1]
        long_ = whole >= MIN_WORDS
        places, which, whole = places[long_], which[long_], whole[long_]
        if not len(places):
            return
        order = np.argsort(which, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(which[order])) + 1)
        for group in groups:
            i = group[0]
            low = int(self.at[places[i]])
            found = runs_across(self.words, self.anchors, low, low + int(self.size[places[i]]), low + int(whole[i]))
            if found:
                moved = (self.at[places[group]] - low)[:, None, None] * np.array([1, 1, 0]) + np.array(found)
                self.runs.append(moved.reshape(-1, 3))

    def _join_rest(self) -> None:
        """Join what is left of each sequence pair by pair from the middle, and search those boundaries too."""
        edges = np.flatnonzero(np.diff(self.part)) + 1
        stack = list(zip([0, *edges.tolist()], [*edges.tolist(), len(self.part)])) if len(self.part) else []
        ends = self.at + self.size
        while stack:
            a, b = stack.pop()
            low, high = int(self.at[a]), int(ends[b - 1])
            if b - a < 2 or high - low < MIN_WORDS:
                continue
            cut = a + int(np.clip(np.searchsorted(self.at[a:b], (low + high) // 2), 1, b - a - 1))
            found = runs_across(self.words, self.anchors, low, int(self.at[cut]), high)
            if found:
                self.runs.append(np.array(found))
            stack += [(a, cut), (cut, b)]

    def maximal_runs(self) -> np.ndarray:
        """All runs as rows of start, end and smallest period, in order of start and period."""
        if not self.runs:
            return np.zeros((0, 3), dtype=np.int64)
        start, end, period = np.unique(np.concatenate(self.runs), axis=0).T
        order = np.lexsort((start, period))
        start, end, period = start[order], end[order], period[order]
        # Parts of one run overlap by its period or more; different runs of a period overlap by less.
        new_period = np.append(True, period[1:] != period[:-1])
        base = np.cumsum(new_period) * (int(end.max()) + 1)
        reached = np.maximum.accumulate(end + base) - base
        opens = new_period.copy()
        opens[1:] |= start[1:] > reached[:-1] - period[1:]
        first = np.flatnonzero(opens)
        start, end, period = start[first], np.maximum.reduceat(end, first), period[first]
        # The same words can also be found with a multiple of their smallest period.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        own = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))
        runs = np.stack([start[own], end[own], period[own]], axis=1)
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by 16 words in a row that occur again in the same text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = grams(words, STRETCH)
    whole = np.flatnonzero(row[: len(hashes)] == row[STRETCH - 1 :])
    keys = mix(hashes[whole] + row[whole].astype(_U) * _U(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[whole[repeated]] += 1
    edge[whole[repeated] + STRETCH] -= 1
    starts, ends, _ = spans(np.cumsum(edge[:-1]) > 0, first)
    return starts, ends


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of some texts, as rows of start, end and period in words of all texts, and each text's first word."""
    starts, ends, first = spans(NOT_SPACE[data], offsets)
    words = span_hashes(data, starts, ends)
    if len(words) < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64), first
    low, high = _repeated_stretches(words, first)
    enough = high - low >= MIN_WORDS
    return Grammar(words, grams(words, ANCHOR), low[enough], high[enough]).maximal_runs(), first


def _collapse(texts: pa.Array) -> Iterator[list[pa.Array]]:
    for row, end, data, offsets in blocks(texts):
        runs, first = word_runs(data, offsets)
        run_first = np.searchsorted(runs[:, 0], first)
        whole = data.tobytes()
        kept_texts = []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = whole[a:b].split()
            own = runs[run_first[i] : run_first[i + 1]] - np.array([first[i], first[i], 0])
            if len(own):
                dropped = np.zeros(len(words), dtype=bool)
                for start, stop, period in own.tolist():
                    dropped[start + period : stop] = True
                words = [words[k] for k in np.flatnonzero(~dropped).tolist()]
            kept_texts.append(b" ".join(words))
        start = runs[:, 0] - first[np.searchsorted(run_first, np.arange(len(runs)), side="right") - 1]
        fields = [pa.array(x, pa.int64()) for x in (start, runs[:, 1] - runs[:, 0], runs[:, 2])]
        yield [
            pa.ListArray.from_arrays(pa.array(run_first, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
            pa.array(kept_texts, pa.binary()).cast(pa.string()),
        ]


def collapse_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, its periodic runs, and its text with each run cut to one period.

    Words stand between white space and are compared exactly.  A run is a stretch of words in which those a smallest
    ``period`` apart are identical; it has 24 words and 3 periods at least, and can't be extended.  Adds ``runs`` (start
    in words from 0, length and period, by start and period) and ``collapsed``: the words outside the later periods of
    all runs, joined by single spaces.

    A null or empty text has no runs and collapses to an empty text.  Repeated rows are returned each.  Texts are
    searched as a whole, however long.  An empty table gives an empty result.  A kept column with the name of a result
    gives way to it.
    """
    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return add_text_columns(docs, text_column, keep, fields, _collapse)
