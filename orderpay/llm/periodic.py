"""Periodic runs in texts: stretches that say the same few words again and again.

A run is a longest stretch of words in which words ``period`` apart are equal,
for the smallest such period.  It counts from ``REPEATS`` periods and
``SHORTEST`` words on.  Runs are found in two steps:

1. Splitting by frequency.  Every word of a run comes up ``REPEATS`` times or
   more in it.  A word that is rarer than that in its segment (at first a whole
   text) is in no run and splits the segment.  Words that have become rare in
   the smaller segments split those again, until nothing changes.
2. Lag scan.  For each period, the segments left are cut into blocks of that
   length.  A run covers at least three whole blocks, which are equal, so
   only where three neighbouring blocks are equal are words compared one by one.
   All periods together take n log n block comparisons for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.hashing import RangeHashes, mixed

REPEATS, SHORTEST = 4, 6
CHUNK_WORDS = 1_000_000


class _Codes(dict):
    """Numbers words in the order in which they first come up."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches without words too rare for a run, in order.

    ``words`` are numbered from 0, ``segment`` is the text of each word, ascending.
    """
    at = np.arange(len(words))
    starts, ends = [at[:0]], [at[:0]]
    span = int(words.max(initial=0)) + 1
    while len(at):
        _, inverse, counts = np.unique(segment * span + words[at], return_inverse=True,
                                       return_counts=True)
        rare = counts[inverse] < REPEATS
        splits = np.zeros(int(segment[-1]) + 1, bool)
        splits[segment[rare]] = True
        again = splits[segment]
        stable = np.flatnonzero(~again)
        if len(stable):
            new = np.r_[True, segment[stable][1:] != segment[stable][:-1]]
            starts.append(at[stable[new]])
            ends.append(at[stable[np.r_[new[1:], True]]] + 1)
        left = again & ~rare
        at, segment = at[left], segment[left]
        segment = np.cumsum(np.r_[True, (np.diff(at) > 1) | (np.diff(segment) > 0)][:len(at)])
        long_enough = np.bincount(segment)[segment] >= SHORTEST if len(at) else segment > 0
        at, segment = at[long_enough], segment[long_enough]
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(start)
    return start[order], end[order]


def _repeating(words: np.ndarray, low: int, high: int, period: int) -> Iterator[tuple[int, int]]:
    """The longest stretches from ``low`` to ``high`` whose words repeat after ``period``."""
    same = np.r_[False, words[low:high - period] == words[low + period:high], False]
    turns = low + np.flatnonzero(same[1:] != same[:-1])
    yield from zip(turns[::2].tolist(), (turns[1::2] + period).tolist(), strict=True)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs, sorted by start and period.

    ``words`` are numbered from 0, ``text`` is the number of each word's text, ascending.
    """
    start, end = frequent_segments(words, text)
    size = end - start
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    # The segments one after the other, longest first, each followed by a word of its own.
    begins = np.cumsum(size + 1) - size - 1
    place = np.repeat(start - begins, size + 1) + np.arange(int((size + 1).sum()))
    own = words[np.minimum(place, len(words) - 1)] if len(words) else words
    own[begins + size] = int(words.max(initial=0)) + 1 + np.arange(len(size))
    hashes = RangeHashes(mixed(own.astype(np.uint64) + np.uint64(1)))
    covered = np.zeros(len(own), np.int64)  # the furthest end of the runs found over each word
    found = []
    for period in range(1, int(size.max(initial=0)) // REPEATS + 1):
        wide = int(np.searchsorted(-size, -REPEATS * period, side="right"))
        edges = np.arange(0, int(begins[wide - 1] + size[wide - 1]) + 1, period)
        blocks = hashes.of(edges[:-1], edges[1:])
        same = np.r_[False, blocks[1:] == blocks[:-1], False]
        turns = np.flatnonzero(same[1:] != same[:-1])
        first, last = turns[::2], turns[1::2] + 1
        three = last - first >= REPEATS - 1
        for a, b in zip(edges[first[three]].tolist(), edges[last[three]].tolist(), strict=True):
            if covered[a] >= b:
                continue  # a run with a shorter period, which repeats after this one too
            # Beyond the equal blocks, less than a period can be left on either side.
            for start, end in _repeating(own, max(0, a - period), min(len(own), b + period), period):
                if end - start >= max(SHORTEST, REPEATS * period) and covered[start] < end:
                    covered[start:end] = np.maximum(covered[start:end], end)
                    found.append((int(place[start]), end - start, period))
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    chunk, total = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        chunk.append(words)
        total += len(words)
        if total > CHUNK_WORDS:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def runs_of_texts(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, str]]:
    """Each text's runs, and the text with every run cut down to its first period."""
    codes = _Codes()
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((codes[w] for t in texts for w in t), np.int64, int(sizes.sum()))
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    begins = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(runs[:, 0], np.r_[begins, sizes.sum()])
    for text, begin, low, high in zip(texts, begins, bounds, bounds[1:], strict=False):
        own = runs[low:high] - (begin, 0, 0)
        if len(own):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, b" ".join(text).decode("utf-8", "surrogatepass")


def _find(texts: pd.Series) -> pd.DataFrame:
    rows = [(*runs.T, collapsed) for chunk in _chunks(texts)
            for runs, collapsed in runs_of_texts(chunk)]
    return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])


def with_runs(docs: DataFrame, *, text: str = "text", runs: str = "runs",
              collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with its texts' periodic runs and with the texts collapsed.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and
    ``period``, sorted by start and period.  ``collapsed`` is the text without
    the words that any run holds after its first period; words are joined by
    single spaces.  ASCII white space separates words.  Null and empty texts
    have no runs and collapse to the empty text.  Columns that already have one of
    the two names are replaced; all others are kept.
    """
    find = F.pandas_udf(
        _find, "start array<long>, length array<long>, period array<long>, collapsed string")
    found = docs.select(F.struct("*").alias("row"), find(F.col(text).cast("string")).alias("found"))
    return found.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in (runs, collapsed)],
        F.arrays_zip("found.start", "found.length", "found.period").alias(runs),
        F.col("found.collapsed").alias(collapsed))
