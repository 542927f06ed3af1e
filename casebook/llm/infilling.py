"""Turns texts into fill-in-the-middle training examples, cut at word ends that a wavelet matrix locates.

Every byte of a text has a class: white space or not, last byte of a word or not, first byte of a character or not.  A
wavelet matrix over the classes counts those of one class before any position.  Such ranks add up to the number of
words or characters before a position, and bisection on them finds where a given number of words ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.textblocks import NOT_SPACE, blocks, spans
from casebook.llm.textcolumns import add_text_columns

SEED = 42
#: Percent of the texts that are cut, and of those the percent that have the suffix first.
PERCENT = 50
SUFFIX_FIRST = 80
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Bits of a byte's class.
SPACE, WORD_END, INNER = 4, 2, 1

_U = np.uint64


class BitRank:
    """Counts the ones before any position of a bit array, from one total per 64 bits."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.zeros(len(bits) // 64 + 1, dtype=_U)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(_U)
        return self.before[word] + np.bitwise_count(self.words[word] & ((_U(1) << bit) - _U(1)))


class WaveletMatrix:
    """A sequence of small numbers, one bit array for each binary digit, sorted by the digits before it."""

    def __init__(self, values: np.ndarray, digits: int) -> None:
        self.levels: list[tuple[int, BitRank, int]] = []
        for digit in reversed(range(digits)):
            one = (values >> digit & 1).astype(bool)
            self.levels.append((digit, BitRank(one), int(len(one) - np.count_nonzero(one))))
            values = np.concatenate([values[~one], values[one]])

    def rank(self, value: int, position: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each position."""
        start, end = np.zeros(1, dtype=np.int64), position
        for digit, bits, zeros in self.levels:
            start_ones, ones = bits.ones(start), bits.ones(end)
            start, end = (zeros + start_ones, zeros + ones) if value >> digit & 1 else (start - start_ones, end - ones)
        return end - start


class WordCounts:
    """Word ends and characters before any byte position of some texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        visible = NOT_SPACE[data]
        classes = np.where(visible, 0, SPACE).astype(np.uint8)
        classes[spans(visible, offsets)[1] - 1] |= WORD_END
        classes[(data & 0xC0) == 0x80] |= INNER
        self.matrix = WaveletMatrix(classes, 3)

    def words(self, position: np.ndarray) -> np.ndarray:
        return self.matrix.rank(WORD_END, position) + self.matrix.rank(WORD_END | INNER, position)

    def characters(self, position: np.ndarray) -> np.ndarray:
        return position - self.matrix.rank(INNER, position) - self.matrix.rank(WORD_END | INNER, position)

    def end_of_word(self, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first position from ``low`` to ``high`` with ``count`` word ends before it, counted from the first byte."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.words(middle) >= count
            high, low = np.where(enough, middle, high), np.where(enough | (low >= high), low, middle + 1)
        return low


def _cuts(column: pa.Array) -> Iterator[list[pa.Array]]:
    """Units of each text, and the characters before and between two cuts, drawn from a pair of numbers."""
    draws = np.stack([column.field(i).to_numpy(zero_copy_only=False) for i in (1, 2)])
    for row, end, data, offsets in blocks(column.field(0)):
        counts = WordCounts(data, offsets)
        low, high = offsets[:-1], offsets[1:]
        before = counts.words(low)
        words = counts.words(high) - before
        # White space behind the last word is a unit of its own.
        blank_end = np.zeros(len(words), dtype=bool)
        filled = high > low
        blank_end[filled] = ~NOT_SPACE[data[high[filled] - 1]]
        units = words + blank_end
        cuts = np.sort(draws[:, row:end] % (units + 1), axis=0)
        places = [np.where(cut > words, high, counts.end_of_word(before + cut, low, high)) for cut in cuts]
        marks = [counts.characters(place) for place in (low, *places)]
        yield [pa.array(units), pa.array(marks[1] - marks[0]), pa.array(marks[2] - marks[1])]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = SEED,
    percent: int = PERCENT,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """All columns of ``docs``, with the text as a training example for filling in its middle.

    A unit is a word with the white space before it, or white space that ends the text.  Two cuts behind units, drawn
    from the seed and the document's id, give prefix, middle and suffix.  Adds ``units``; ``form``: 'psm' (prefix, suffix,
    middle), 'spm' (suffix first) or 'plain' (left as it is); and ``prefix_chars`` and ``middle_chars``, null for 'plain'.

    ``percent`` of the texts are cut, and ``suffix_first`` percent of those have the suffix first.  A null or empty text
    is plain and stays null or empty; so does a text that holds a marker.  Rows with the same id are cut by the same
    numbers; a null id counts as an id of its own.  Texts of any length are cut as a whole.  An empty table gives an empty
    result.  A column with the name of a result gives way to it.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    added = ("units", "form", "prefix_chars", "middle_chars")
    keep = [c for c in docs.columns if c not in added]
    drawn = docs.select(*[F.col(f"`{c}`") for c in keep], F.struct(F.col(f"`{text_column}`").alias("text"), *[d.alias(f"d{i}") for i, d in enumerate(draws)]).alias("__cut"))
    cut = add_text_columns(drawn, "__cut", [*[c for c in keep if c != text_column], "__cut"], "__units bigint, __before bigint, __between bigint", _cuts)
    text = F.col("__cut.text")
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains(text, F.lit(marker))
    plain = F.coalesce(text == "", F.lit(True)) | F.coalesce(marked, F.lit(True)) | (F.col("__cut.d2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("__cut.d3") % 100 < suffix_first, "spm").otherwise("psm")
    before, between = F.col("__before").cast("int"), F.col("__between").cast("int")
    prefix = F.substring(text, F.lit(1), before)
    middle = F.substring(text, before + 1, between)
    suffix = F.substring(text, before + between + 1, F.length(text))
    example = (
        F.when(plain, text)
        .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return cut.select(
        *[example.alias(c) if c == text_column else F.col(f"`{c}`") for c in keep],
        F.col("__units").alias("units"), form.alias("form"),
        F.when(~plain, F.col("__before")).alias("prefix_chars"), F.when(~plain, F.col("__between")).alias("middle_chars"),
    )


def restore_text(example: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made an example of.  Each marker stands in an example once."""

    def part(after: str, until: str) -> Column:
        return F.split_part(F.split_part(example, F.lit(until), F.lit(1)), F.lit(after), F.lit(2))

    middle = F.split_part(example, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(example)
    )
