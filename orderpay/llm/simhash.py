"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy keys.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  To find fingerprints that differ in at most three bits, each
is cut into three segments.  Three differing bits leave at least two segments
with at most one each.  The codeword of the Golay code nearest to such a segment
of either fingerprint is near that of the other too.  So both have the pair made
of the first one's nearest codeword for one segment and the second one's for the
other, and meet there, where their distance is verified.

Equal fingerprints are reduced to one row first.  Under a key only enough
verified links to connect its fingerprints are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from orderpay.llm.common import materialize
from orderpay.llm.components import connected_components
from orderpay.llm.golay import codeword_indices

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_DISTANCE = 3  # what the three segments guarantee
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``shingle`` words, or of all words if there are fewer.

    Words are separated by ASCII white space; A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64,
                       len(words) - size + 1)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes; 0 if there are none."""
    if not len(hashes):
        return 0
    # Eight bits are counted at a time, one in each byte, over runs short enough for a byte.
    starts = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)  # [bit within a byte, byte]
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & LANES, starts)
        counts[k] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return sum(1 << int(8 * byte + k) for k, byte in np.argwhere(2 * counts > len(hashes)))


def _fingerprint(text: str, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = [majority_bits(shingle_hashes(t, shingle)) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return fingerprint(F.col(text)).alias("fingerprint")


def fingerprints(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of each row; a text without words has fingerprint 0."""
    return docs.select(F.col(id).alias(id), _fingerprint(text, shingle))


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint under pairs of near codewords of two of its segments, one of them the nearest."""
    for batch in batches:
        for first in range(0, len(batch), 5_000):
            prints = batch["fingerprint"].to_numpy()[first:first + 5_000]
            bits = prints.view(np.uint64)
            near = [codeword_indices((bits >> np.uint64(at)) & np.uint64((1 << width) - 1))
                    for at, width in SEGMENTS]
            for number, (x, y) in enumerate(((0, 1), (0, 2), (1, 2))):
                (left, n_left), (right, n_right) = near[x], near[y]
                keys = (number << 24) | np.c_[(left[:, :1] << 12) | right, (left[:, 1:] << 12) | right[:, :1]]
                real = np.c_[np.arange(right.shape[1]) < n_right[:, None],
                             np.arange(1, left.shape[1]) < n_left[:, None]]
                yield pd.DataFrame({"key": keys[real].astype(np.int32),
                                    "fingerprint": np.repeat(prints, real.sum(axis=1))})


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links (others, one) that connect what chains of near fingerprints connect.

    Each fingerprint is linked once, when it is first reached, so dense groups
    cost little more than one pass.
    """
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                yield rest[near], one
                reached.extend(rest[near])
                rest = rest[~near]


def _link(keys: np.ndarray, prints: np.ndarray, distance: int) -> pd.DataFrame:
    """Verified links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= 16, sizes)
    a, b = [], []
    for step in range(1, min(16, sizes.max())):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        near = same[np.bitwise_count(prints[same + step] ^ prints[same]) <= distance]
        a.append(prints[near + step])
        b.append(prints[near])
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
        for others, one in spanning_links(prints[start:start + size], distance):
            a.append(others)
            b.append(np.full(len(others), one))
    if not a:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    found = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]).view(np.int64), axis=1)
    return pd.DataFrame({"a": found[0], "b": found[1]})


def fingerprint_links(prints: DataFrame, *, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in ``distance`` bits or fewer.

    They connect all that is near, but two near fingerprints may be linked by
    way of others only.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sorted by key; the last key of a batch may go on in the next.
        keys, held = np.empty(0, np.int32), np.empty(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            keys = np.r_[keys, batch["key"].to_numpy()]
            held = np.r_[held, batch["fingerprint"].to_numpy().view(np.uint64)]
            done = np.searchsorted(keys, keys[-1])
            if done:
                yield _link(keys[:done], held[:done], distance)
                keys, held = keys[done:], held[done:]
        if len(keys):
            yield _link(keys, held, distance)

    return (
        prints.select("fingerprint").distinct()
        .mapInPandas(_keys, "key int, fingerprint long")
        .repartition("key").sortWithinPartitions("key")
        .mapInPandas(link, "a long, b long")
    )


def _with_first(prints: DataFrame, distance: int) -> DataFrame:
    """Add ``_first``: the smallest ``_place`` of each row's component."""
    smallest = prints.groupBy("fingerprint").agg(F.min("_place").alias("_least"))
    groups = materialize(connected_components(fingerprint_links(prints, distance=distance)),
                         "fingerprint-groups")
    owned = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("component"))
    named = owned.groupBy("component").agg(F.min("_least").alias("_first"))
    by_print = owned.select("fingerprint", "component").join(named, "component")
    return prints.join(by_print.drop("component"), "fingerprint")


def near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 3,
                distance: int = MAX_DISTANCE) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component_id`` of each row.

    Documents are in one component when a chain of fingerprints, each within
    ``distance`` bits of the next, connects them; the component is named by its
    smallest id (null only if all its ids are null).  Texts without words share
    fingerprint 0, which links like any other.  Rows that repeat stay repeated.
    """
    prints = materialize(docs.select(F.col(id).alias("_place"), _fingerprint(text, shingle)),
                         "fingerprints")
    return _with_first(prints, distance).select(
        F.col("_place").alias(id), "fingerprint", F.col("_first").alias("component_id"))


def drop_near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                     shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Every column is kept as it is.  Ids may be null or repeat: null comes after
    all others, and a hash of the row decides between equal ids.  Rows that are
    the same in every column count as one document and stay or go together.
    """
    row = F.xxhash64(*[docs[f.name] for f in docs.schema
                       if not isinstance(f.dataType, (MapType, VariantType))])
    place = F.struct(F.col(id).isNull().alias("missing"), F.col(id).alias("id"), row.alias("row"))
    prints = materialize(docs.select(place.alias("_place"), _fingerprint(text, shingle)),
                         "fingerprints")
    dropped = _with_first(prints, distance).where("_place != _first").select(
        F.col("_place.id").alias("_id"), F.col("_place.row").alias("_row"))
    return docs.join(dropped, docs[id].eqNullSafe(dropped["_id"]) & (row == dropped["_row"]),
                     "left_anti")
