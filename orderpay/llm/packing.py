"""Packing of tokenized documents into full training sequences by minimum bin slack.

Only the number of pieces of each length matters for the plan, a table with at
most one row per length.  For each sequence, the longest piece left is
completed by the combination that fills it best, found by subset sums over the
lengths left; the combination is taken out as often as the counts allow.  The
pieces themselves stay distributed: each is numbered among those of its length,
and its number tells its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderpay.llm.bpe import load_encoder, ranks_path, spaced_words
from orderpay.llm.common import materialize, number_rows

MAX_TOKENS = 2048
END = 0
KNOWN_WORDS = 400_000


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of the lengths in ``counts`` with the largest sum up to ``capacity``.

    Longer pieces are preferred among equally full combinations.  Bit ``s`` of
    a set says that the sum ``s`` can be reached.
    """
    lengths = sorted((n for n in counts if n <= capacity), reverse=True)
    mask = (1 << (capacity + 1)) - 1
    reached = [1]
    for length in lengths:
        sums, left, step = reached[-1], min(counts[length], capacity // length), 1
        while left:
            take = min(step, left)
            sums |= (sums << take * length) & mask
            left, step = left - take, step * 2
        reached.append(sums)
        if sums >> capacity & 1:
            break
    rest, chosen = reached[-1].bit_length() - 1, {}
    for length, before in zip(reversed(lengths[:len(reached) - 1]), reversed(reached[:-1]),
                              strict=True):
        while not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + 1
            rest -= length
    return chosen


@dataclass(frozen=True)
class Run:
    """Pieces ``first`` and on of one length: ``each`` to a sequence, from ``sequence`` on."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[n]`` pieces of each length ``n``, sorted by length and number."""
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(others, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            runs.append(Run(length, used[length], sequence, each, offset))
            offset += each * length
            used[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return sorted(runs, key=lambda r: (r.length, r.first))


def _cut(path: str, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids = load_encoder(path)
        known: dict[str, bytes] = {}
        for batch in batches:
            rows = []
            for id, text in zip(batch["id"], batch["text"], strict=True):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                parts = []
                for word in spaced_words(text or ""):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(to_ids(word), "<u4").tobytes()
                    parts.append(ids)
                parts.append(END.to_bytes(4, "little"))
                ids = b"".join(parts)
                total = len(ids) // 4
                start, end, piece = 0, total % capacity or capacity, 0
                while start < total:
                    rows.append((id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return cut


def token_pieces(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                 capacity: int = MAX_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces.

    A document is its token ids followed by the id 0.  Only longer documents
    than ``capacity`` are cut; their first piece takes what is left over.
    """
    kind = StructField("id", docs.schema[id].dataType)
    rest = StructType.fromDDL("piece int, start long, length long, ids_crc32 long")
    return docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInPandas(
        _cut(ranks_path(tokenizer_dir), capacity), StructType([kind, *rest]))


def pack_documents(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                   capacity: int = MAX_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens.

    One row per piece: ``id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (tokens before it in its sequence).  Null and empty texts are
    documents of one token.  Ids may be null or repeat.  Other columns are left
    out.
    """
    pieces = materialize(token_pieces(docs, id=id, text=text, capacity=capacity,
                                      tokenizer_dir=tokenizer_dir), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(counts, capacity)
    # A number that grows with length and rank finds the run of a piece.
    span = max(counts.values(), default=0) + 1
    keys = np.array([r.length * span + r.first for r in runs], np.int64)
    table = np.array([(r.first, r.sequence, r.each, r.offset) for r in runs], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, k = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        first, sequence, each, offset = table[
            np.searchsorted(keys, n * span + k, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (k - first) // each,
                             "offset": offset + (k - first) % each * n})

    ranked = number_rows(pieces, sum(counts.values()), ["length"], ["id", "piece"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        F.col("id").alias(id), "piece", "start", "length", "ids_crc32", "_place.*")
