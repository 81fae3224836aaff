"""What each of five text filters removes, in every order in which they can be applied.

A document fails some of the filters and so survives some of the 32 subsets of
them.  Its survival word has one bit for each subset it survives.  Adding up the
words bit by bit gives the survivors of every subset, from which follows what
any order of the filters keeps and removes at each step, without running a
single one of the 120 orders.

The words are added with carry-save adders: three words of one weight become a
word of sums and a word of carries, which has twice the weight.  Equal texts
are merged before, and their number enters the adders at the weights of its
binary digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
SYMBOLS = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 0 to 3.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2 %
    of the characters are capitals A to Z.  D: one of the symbols ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_chars = F.size(words), F.char_length(text)
    capitals = n_chars - F.char_length(F.regexp_replace(text, f"[{ascii_uppercase}]+", ""))
    fails = [n_words < MIN_WORDS,
             F.size(F.array_distinct(words)) * 100 < n_words * MIN_DISTINCT_PERCENT,
             capitals * 100 > n_chars * MAX_CAPITALS_PERCENT,
             text.rlike(SYMBOLS)]
    return sum((fail.cast("int") * (1 << bit) for bit, fail in enumerate(fails)), F.lit(0))


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word of the subsets that hold none of them."""
    sets = np.arange(SUBSETS)
    survives = (sets[:, None] & sets) == 0
    return (survives.astype(np.uint64) << sets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each of the 32 bits, how many words have it set, ``words[i]`` counted ``times[i]`` times."""
    counts, bits = np.zeros(32, np.int64), np.arange(32, dtype=np.uint32)
    carries, weight = words[:0], 0
    while len(carries) or (times >> weight).any():
        level = np.concatenate([carries, words[(times >> weight) & 1 == 1]])
        carried = [words[:0]]
        while len(level) > 2:
            third = len(level) // 3
            a, b, c = level[:3 * third].reshape(3, third)
            carried.append((a & b) | ((a ^ b) & c))
            level = np.concatenate([a ^ b ^ c, level[3 * third:]])
        counts += ((level[:, None] >> bits) & 1).sum(axis=0, dtype=np.int64) << weight
        carries, weight = np.concatenate(carried), weight + 1
    return counts


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table = survival_words()
    for batch in batches:
        rows = [(*key, positional_counts(table[group["failed"]], group["times"].to_numpy()))
                for key, group in batch.groupby(["part", "good", "toxic"], sort=False)]
        yield pd.DataFrame(rows, columns=["part", "good", "toxic", "survivors"])


def subset_survivors(docs: DataFrame, labels: DataFrame, *, id: str, text: str,
                     part: str) -> DataFrame:
    """Per ``part``, ``good`` and ``toxic``: how many documents survive each subset of filters."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    judged = docs.select(
        F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"),
        failed_filters(content).alias("failed"))
    marks = labels.groupBy(F.col(id).alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["digest", "failed", "part", "good", "toxic"]
    # Copies melt into one row per kind before all of one text meet.
    kinds = (
        judged.join(marks, "id", "left").fillna(False, ["good", "toxic"])
        .groupBy(*kind, "id").agg(F.count(F.lit(1)).alias("times"))
        .groupBy(*kind).agg(F.min(F.struct("id", "times")).alias("first"), F.sum("times").alias("times"))
    )
    first_id = F.min(F.struct("first.id")).over(Window.partitionBy("digest"))["id"]
    originals = F.when(F.col("first.id").eqNullSafe(first_id), F.col("first.times")).otherwise(0)
    split = kinds.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("times")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"),
                 (F.col("times") - F.col("originals")).alias("times")))))
    return split.where("times > 0").mapInPandas(
        _add_up, "part string, good boolean, toxic boolean, survivors array<long>")


def _steps() -> Column:
    """Every step of every order: its filter, and the subsets applied before and after it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append(F.struct(
                F.lit(order).alias("filter_order"), F.lit(step).alias("step"),
                F.lit(bit).alias("bit"), F.lit(before).alias("before")))
            before |= bit
    return F.array(*steps)


def audit_filters(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """One row per part, order of the filters A to E and step, zeros included.

    Filters A to D are those of :func:`failed_filters`; E fails a document whose text
    a smaller id has, in any part.  Counted within the part: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail this filter but were removed earlier),
    ``unique_fails`` (fail this filter only), ``good_lost`` and ``toxic_lost`` (removed
    here, with ``quality`` or ``toxic`` 1 in ``labels``), and ``shapley`` (removed by this
    filter, summed over all orders).

    A null text counts as empty, a null part as the empty string, and a null id as
    smaller than all others.  Rows with the same id and text are no copies of each
    other.  If ``labels`` repeats an id, one 1 is enough.  An empty table has no parts.
    """
    counts = subset_survivors(docs, labels, id=id, text=text, part=part).select(
        "part", "good", "toxic", F.posexplode("survivors").alias("subset", "n"))
    per_subset = counts.groupBy("part", "subset").agg(
        F.sum("n").alias("all"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    per_part = per_subset.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("subset", "all", "good", "toxic"))).alias("left"))
    rows = per_part.select("part", "left", F.inline(_steps()))

    def left(subset: Column, kind: str = "all") -> Column:
        return F.get("left", subset)[kind]

    before, bit, everything = F.col("before"), F.col("bit"), F.lit(SUBSETS - 1)
    after = before.bitwiseOR(bit)
    removed = left(before) - left(after)
    return rows.select(
        "part", "filter_order", "step", left(after).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(bit) - removed).alias("redundant"),
        (left(everything - bit) - left(everything)).alias("unique_fails"),
        (left(before, "good") - left(after, "good")).alias("good_lost"),
        (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "bit")).alias("shapley"))
