"""Approximate nearest neighbours with vantage-point trees.

A node of such a tree splits its vectors by their distance from one of them.
A small tree over a sample deals all vectors into shards, near ones together,
and each shard's task builds a tree over its own.  A query first searches the
shard it would lie in.  With the distances found there it goes on to those other
shards, and to those nodes within a shard, that the triangle inequality,
sharpened by a tunable factor, does not rule out.  Factor one keeps the search
exact; larger factors skip more.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.llm.common import materialize

LEAF = 128
SHARD_ROWS = 10_000
SAMPLE = 10_000
SAMPLED_LEAF = 16
QUERY_BATCH = 1_000
FACTOR = 1.1


@dataclass(frozen=True)
class Node:
    """Vectors up to ``radius`` from ``centre`` are ``inside``; a leaf holds ``rows``."""

    rows: np.ndarray | None = None
    centre: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def stacked(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """A row for each vector, in double precision whatever they are stored as."""
    return np.stack(list(vectors)).astype(float)


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, a row per query."""
    found = np.empty((len(queries), len(vectors)))
    for i, q in enumerate(queries):
        gap = vectors - q
        found[i] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return found


def may_reach(queries: np.ndarray, vectors: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Whether any of the vectors may be as near to each query as its ``reach``.

    Scalar products tell this for all pairs at once, up to rounding, which never rules out a
    vector that is near enough.
    """
    squares = (np.einsum("ij,ij->i", queries, queries)[:, None]
               + np.einsum("ij,ij->i", vectors, vectors))
    away = squares * (1 - 1e-9) - 2 * (queries @ vectors.T)
    return ~((away > reach[:, None] ** 2) & np.isfinite(away)).all(axis=1)


def build(vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator,
          leaf: int = LEAF) -> Node:
    """The tree over ``vectors[rows]``; equal vectors may lie on both sides of a split."""
    if len(rows) <= leaf:
        return Node(rows=rows)
    # Of a few candidates, the one whose distances differ most tells the vectors apart best.
    some = rng.choice(rows, min(5, len(rows)), replace=False)
    spread = distances(vectors[some], vectors[rng.choice(rows, min(200, len(rows)), replace=False)])
    centre = vectors[some[spread.std(axis=1).argmax()]]
    away = distances(centre[None], vectors[rows])[0]
    half = len(rows) // 2
    order = np.argpartition(away, half)
    return Node(None, centre, float(away[order[half]]), build(vectors, rows[order[:half]], rng, leaf),
                build(vectors, rows[order[half:]], rng, leaf))


def within_reach(gap: np.ndarray, reach: np.ndarray, factor: float) -> np.ndarray:
    """Whether the far side of a split, ``gap`` away, may hold something as near as ``reach``."""
    return factor * np.abs(gap) <= reach * (1 + 1e-12)


def leaves_within(node: Node, vectors: np.ndarray, who: np.ndarray, reach: np.ndarray,
                  factor: float) -> Iterator[tuple[Node, np.ndarray]]:
    """Every leaf, with those of ``vectors[who]`` that lie in it or reach into it."""
    if node.rows is not None:
        yield node, who
    else:
        gap = distances(node.centre[None], vectors[who])[0] - node.radius
        across = within_reach(gap, reach[who], factor)
        yield from leaves_within(node.inside, vectors, who[(gap <= 0) | across], reach, factor)
        yield from leaves_within(node.outside, vectors, who[(gap > 0) | across], reach, factor)


@dataclass(frozen=True)
class ShardMap:
    """Which shards hold the vectors near a given one.

    Vectors of each length have a tree of their own, and ``rows`` of its leaves are shard
    numbers.  A leaf has several shards if many vectors lie in it, such as copies of one
    vector.  Lengths that the sample lacks are rare and have ``others``.
    """

    trees: dict[int, Node]
    others: np.ndarray
    factor: float

    @classmethod
    def of_sample(cls, sample: list[np.ndarray], n_rows: int, shard_rows: int,
                  factor: float) -> ShardMap:
        each = n_rows / max(1, len(sample))  # rows that a sampled one stands for
        trees = {}
        for size in {len(v) for v in sample}:
            known = stacked(v for v in sample if len(v) == size)
            everyone = np.arange(len(known))
            top = build(known, everyone, np.random.default_rng(size),
                        max(SAMPLED_LEAF, int(shard_rows / each)))
            # Equal vectors go to one leaf, so the leaves are counted anew.
            nowhere, first, numbered = np.full(len(known), -1.0), 0, {}
            for leaf, own in leaves_within(top, known, everyone, nowhere, factor):
                parts = max(1, math.ceil(len(own) * each / shard_rows))
                numbered[id(leaf)] = np.arange(first, first + parts)
                first += parts
            trees[size] = _with_leaves(top, numbered)
        return cls(trees, np.arange(math.ceil(8 * each / shard_rows)), factor)

    def shards(self, vectors: pd.Series, reach: pd.Series) -> pd.Series:
        """The shards within ``reach`` of each vector; just its own place if that is negative."""
        found = [[] for _ in range(len(vectors))]
        sizes, reach = vectors.map(len).to_numpy(), reach.to_numpy(float)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            tree = self.trees.get(int(size), Node(rows=self.others))
            matrix = stacked(vectors.iloc[rows])
            for leaf, who in leaves_within(tree, matrix, np.arange(len(rows)), reach[rows],
                                           self.factor):
                for row in rows[who]:
                    found[row].extend(leaf.rows)
        return pd.Series(found)


def _with_leaves(node: Node, rows: dict[int, np.ndarray]) -> Node:
    if node.rows is not None:
        return replace(node, rows=rows[id(node)])
    return replace(node, inside=_with_leaves(node.inside, rows),
                   outside=_with_leaves(node.outside, rows))


class Search:
    """The ``k`` nearest vectors found for a batch of queries, no farther than their ``reach``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray,
                 query_ids: np.ndarray, reach: np.ndarray, k: int, factor: float) -> None:
        self.vectors, self.ids, self.queries, self.query_ids = vectors, ids, queries, query_ids
        self.reach, self.factor = reach, factor
        self.away = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def run(self, tree: Node) -> None:
        """Search each query's own leaf first, then every other leaf once for all queries that reach it."""
        everyone, nowhere = np.arange(len(self.queries)), np.full(len(self.queries), -1.0)
        own = np.zeros(len(self.queries), int)
        for number, (leaf, who) in enumerate(
                leaves_within(tree, self.queries, everyone, nowhere, self.factor)):
            own[who] = number
            self._compare(leaf.rows, who)
        reach = np.minimum(self.away[:, -1], self.reach)
        for number, (leaf, who) in enumerate(
                leaves_within(tree, self.queries, everyone, reach, self.factor)):
            self._compare(leaf.rows, who[own[who] != number])

    def _compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        reach = np.minimum(self.away[who, -1], self.reach[who])
        who = who[may_reach(self.queries[who], self.vectors[rows], reach)]
        if not len(who):
            return
        away = distances(self.queries[who], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], away.shape)
        away = np.where(ids == self.query_ids[who][:, None], np.inf, away)
        away, ids = np.c_[self.away[who], away], np.c_[self.found[who], ids]
        order = np.lexsort((ids, away), axis=1)[:, :self.away.shape[1]]
        self.away[who] = np.take_along_axis(away, order, 1)
        self.found[who] = np.take_along_axis(ids, order, 1)


def _usable(vector: Column) -> Column:
    """Not null or zero, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 10, factor: float = FACTOR,
            id: str = "vec_id", vector: str = "embedding",
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id``, ``rank``, id, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  Ids are whole numbers.  Rows with a null id, and vectors that are null,
    empty, zero or not finite, take no part.  Only vectors of equal length are
    compared, and rows that share the query's id are not its neighbours.  A query with fewer than
    ``k`` others gets them all.
    """
    if factor < 1:
        raise ValueError("factor must be 1 or more")
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id).isNotNull() & _usable(F.col(vector))).select(
            F.col(id).cast("long").alias("id"), F.col(vector).alias("v"),
            F.size(vector).alias("size"))

    n_rows = vectors.count()
    share = min(1.0, SAMPLE / max(1, n_rows))
    shard_map = _map_shards(usable(vectors.sample(share, seed=1)), share, n_rows, shard_rows, factor)

    @F.pandas_udf("array<int>")
    def shards_within(v: pd.Series, reach: pd.Series) -> pd.Series:
        return shard_map.shards(v, reach)

    def placed(rows: DataFrame) -> DataFrame:
        return usable(rows).withColumn("home", shards_within("v", F.lit(-1.0)))

    part = F.pmod(F.xxhash64("id"), F.size("home")).cast("int")
    dealt = placed(vectors).select(
        "size", F.get("home", part).alias("shard"), F.lit(0).alias("kind"), "id", "v",
        F.lit(math.inf).alias("reach"))
    asked = placed(vectors.where(is_query)).withColumn("reach", F.lit(math.inf))

    def ask(shards: Column, queries: DataFrame) -> DataFrame:
        rows = queries.select("size", F.explode(shards).alias("shard"), F.lit(1).alias("kind"),
                              "id", "v", "reach")
        return _search_shards(dealt.unionByName(rows), k, factor)

    best = _nearest_found(ask(F.col("home"), asked), k)
    if shard_map.trees:
        best = materialize(best, "nearest-in-own-shard")
        reach = best.where(F.col("rank") == k).select("id_asked", F.col("score").alias("found"))
        further = asked.join(reach, asked["id"] == reach["id_asked"], "left").withColumn(
            "reach", F.coalesce("found", "reach"))
        elsewhere = ask(F.array_except(shards_within("v", "reach"), "home"), further)
        best = _nearest_found(best.drop("rank").unionByName(elsewhere), k)
    return best.select(F.col("id_asked").alias("query_id"), "rank", F.col("id").alias(id), "score")


def _map_shards(sample: DataFrame, share: float, n_rows: int, shard_rows: int,
                factor: float) -> ShardMap:
    """Made from the ``sample``, a ``share`` of all rows; a table that fits in one shard needs none."""
    if n_rows <= shard_rows:
        return ShardMap({}, np.arange(1), factor)
    known = list(sample.select("v").toPandas()["v"])
    return ShardMap.of_sample(known, round(len(known) / share), shard_rows, factor)


def _nearest_found(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id_asked").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_shards(rows: DataFrame, k: int, factor: float) -> DataFrame:
    """``id_asked``, ``id``, ``score`` of the nearest in each shard that a query (kind 1) visits."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come shard by shard, its vectors before the queries."""
        key, held, tree, ids, matrix = None, [], None, None, None
        for batch in batches:
            for own, rows in batch.groupby(["size", "shard", "kind"], sort=True):
                if own[:2] != key:
                    key, held, tree = own[:2], [], None
                if own[2] == 0:
                    held.append(rows[["id", "v"]])
                    continue
                if tree is None:
                    if not held:
                        continue
                    known = pd.concat(held)
                    ids, matrix = known["id"].to_numpy(np.int64), stacked(known["v"])
                    tree = build(matrix, np.arange(len(ids)), np.random.default_rng(len(ids)))
                for first in range(0, len(rows), QUERY_BATCH):
                    part = rows.iloc[first:first + QUERY_BATCH]
                    asking = part["id"].to_numpy(np.int64)
                    found = Search(matrix, ids, stacked(part["v"]), asking,
                                   part["reach"].to_numpy(), k, factor)
                    found.run(tree)
                    real = np.isfinite(found.away)
                    yield pd.DataFrame({"id_asked": np.repeat(asking, real.sum(axis=1)),
                                        "id": found.found[real], "score": found.away[real]})

    return (
        rows.repartition("size", "shard").sortWithinPartitions("size", "shard", "kind")
        .mapInPandas(search, "id_asked long, id long, score double")
    )
