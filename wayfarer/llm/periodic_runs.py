"""Periodic runs: stretches of a text in which the same words come again and again.

A run of period q repeats its first q words to its end. Periods below FIRST_SCALE are found by comparing
the text with itself at each lag. Longer periods are searched in scales. Within a run, a window of word
groups holds the same groups as the window one period later, so the least group of both, in an order
fixed by a hash, lies exactly one period apart. Neighbouring occurrences of equal least groups at a
scale's distance are seeds, which grow to both sides as far as the words repeat.

A scale's groups are as long as its longest period. Such a group recurs within a run after whole periods
only, so every run has a seed and there are few more seeds than least groups. Groups are told apart by
exact names of all stretches of 1, 2, 4 and so on words, which also let a seed grow in few steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import by_portions, split_words
from wayfarer.session import ship_package

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_SCALE = 32

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "runs array<struct<start long, length long, period long>>, collapsed string"


class Texts:
    """Word codes of several texts in one row, shortest text first, each followed by a code of its own."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes + 1)[:-1]])
        at = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), self.sizes)
        source = np.repeat((np.cumsum(sizes) - sizes)[self.order] - self.starts, self.sizes) + at
        row = np.empty(len(codes) + len(sizes), np.int32)
        row[self.starts + self.sizes] = int(codes.max(initial=-1)) + 1 + np.arange(len(sizes))
        row[at] = codes[source]
        # names[j] tells stretches of 2 ** j words apart, from the first text that has one.
        self.names, self.first = [row], [0]
        while (2 << len(self.names)) // 2 <= self.sizes.max(initial=0):
            size = 1 << len(self.names)
            first, half, known = self.from_size(size), self.names[-1], self.first[-1]
            pairs = half[first - known :].astype(np.int64)
            self.names.append(pd.factorize(pairs[: -size // 2] << 32 | pairs[size // 2 :])[0].astype(np.int32))
            self.first.append(first)

    def from_size(self, words: int) -> int:
        """Where the texts of at least so many words begin."""
        text = int(np.searchsorted(self.sizes, words))
        return int(self.starts[text]) if text < len(self.sizes) else len(self.names[0])

    def alike(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words from a on equal those from b on, or, going back, those that end before a and b."""
        grown = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names, first, size = self.names[level], self.first[level], 1 << level
            step = -grown - size if back else grown
            x, y = a + step - first, b + step - first
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            same = np.zeros(len(a), bool)
            same[inside] = names[x[inside]] == names[y[inside]]
            grown += size * same
        return grown


def _short_periods(texts: Texts, found: list) -> None:
    """Runs of periods below FIRST_SCALE, by comparing the texts with themselves at each lag."""
    words, first = texts.names[0], texts.from_size(MIN_WORDS)
    for period in range(1, FIRST_SCALE):
        same = np.flatnonzero(words[first:-period] == words[first + period :])
        breaks = np.flatnonzero(np.diff(same) != 1)
        low, high = same[np.concatenate([[0], breaks + 1])[: len(same)]], same[np.concatenate([breaks, [-1]])[: len(same)]]
        found.append((low + first, high + first + 1 + period, np.full(len(low), period)))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of each window of `width` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :])


def _least_groups(texts: Texts, first: int, group: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where groups of `group` words lie that are the least of a window, from `first` on, and their keys."""
    level = group.bit_length() - 1
    names = texts.names[level][first - texts.first[level] :].astype(np.uint64)
    shift = group - (1 << level)
    # Different groups keep different keys: each of these steps can be undone.
    keys = (names[: len(names) - shift] << np.uint64(32) | names[shift:]) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    if len(keys) < 2 * window:
        return np.arange(len(keys)) + first, keys
    least = _sliding(keys, window, np.minimum)
    inner = _sliding(least, window, np.maximum)
    chosen = np.concatenate([np.arange(window - 1), np.flatnonzero(inner == keys[window - 1 : len(least)]) + window - 1, np.arange(len(least), len(keys))])
    return chosen + first, keys[chosen]


def _long_periods(texts: Texts, found: list) -> None:
    """Runs of periods from FIRST_SCALE on, grown from equal least groups one period apart."""
    low = FIRST_SCALE
    while MIN_PERIODS * low <= texts.sizes.max(initial=0):
        high = low * 5 // 4
        # A run holds a group as long as the longest period, the window around it, and both one period later.
        at, keys = _least_groups(texts, texts.from_size(MIN_PERIODS * low), high - 1, 2 * low - high + 2)
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        distance = np.diff(at)
        seeds = np.flatnonzero((keys[1:] == keys[:-1]) & (distance >= low) & (distance < high))
        a, period = at[seeds], distance[seeds]
        found.append((a - texts.alike(a, a + period, True), a + period + texts.alike(a, a + period, False), period))
        low = high


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order, for texts of the given numbers of words."""
    texts, found = Texts(codes, sizes), []
    if len(codes):
        _short_periods(texts, found)
        _long_periods(texts, found)
    start, end, period = (np.concatenate(part).astype(np.int64) for part in zip(*found)) if found else np.zeros((3, 0), np.int64)
    enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[enough], end[enough], period[enough]
    # The same stretch also repeats after several periods: the shortest counts.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[new], end[new], period[new]
    text = np.searchsorted(texts.starts, start, "right") - 1
    runs = np.column_stack([texts.order[text], start - texts.starts[text], end - start, period])
    return runs[np.lexsort(runs.T[::-1])]


def _describe(batch: pa.RecordBatch) -> pa.Array:
    words = split_words(batch["text"])
    sizes = np.bincount(words.rows, minlength=words.n_rows)
    text, start, length, period = find_runs(words.codes, sizes).T
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words.n_rows))])
    runs = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays([start, length, period], fields=list(RUN)))

    begin = (np.cumsum(sizes) - sizes)[text] + start
    change = np.bincount(begin + period, minlength=len(words.codes) + 1) - np.bincount(begin + length, minlength=len(words.codes) + 1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(np.bincount(words.rows[kept], minlength=words.n_rows))])
    left = pa.LargeListArray.from_arrays(ends, words.vocabulary.take(pa.array(words.codes[kept])))
    return pa.StructArray.from_arrays([runs, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text") -> Column:
    """A struct of each text's `runs` and of the text `collapsed` to the first period of each.

    Words stand between white space and are numbered from 0. A run has at least MIN_WORDS words and
    MIN_PERIODS periods, reaches as far as its words repeat, and comes with its shortest period. Runs are
    ordered by start, then period. A null, empty or blank text has no runs and collapses to an empty one."""
    ship_package(docs.sparkSession)
    return F.arrow_udf(by_portions(_describe), RESULT)(docs[text])
