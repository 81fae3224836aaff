"""Sharding by a hierarchical weighted hash tree.

A row descends from the root through regions and racks to a shard.  At each
level every child draws an exponential waiting time from a hash of the row's
key and the child's path, divided by the child's weight; the shortest wait
wins.  The draw of one child never depends on its siblings, so a changed
weight moves rows only into or out of the subtree it belongs to.  A shard added
later becomes a region of its own, so it takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  A leaf names its ``shard``; others have children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def build_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of ``regions`` x ``racks`` x ``shards`` equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node("root", tuple(
        Node(f"region{r}", tuple(
            Node(f"rack{k}", tuple(Node(f"shard{s}", shard=next(number)) for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def add_shard(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard, placed in a new region that holds nothing else."""
    def count(node: Node) -> int:
        return sum(map(count, node.children)) if node.children else 1

    number = count(tree)
    shard = Node("shard0", shard=number, own_weight=weight)
    region = Node(f"region{len(tree.children)}", (Node("rack0", (shard,)),))
    return Node(tree.name, (*tree.children, region))


def _paths(node: Node, above: str = "") -> list[tuple[str, Node]]:
    """Every node under its path, parents before their children."""
    path = f"{above}/{node.name}"
    return [(path, node), *(x for c in node.children for x in _paths(c, path))]


def _choices(tree: Node) -> tuple[Column, Column, int]:
    """By node number: the children to draw from and the shard; and the number of levels."""
    nodes = _paths(tree)
    number = {path: i for i, (path, _) in enumerate(nodes)}
    children = F.array(*[
        F.array(*[F.struct(F.lit(f"{path}/{c.name}").alias("path"),
                           F.lit(float(c.weight)).alias("weight"),
                           F.lit(number[f"{path}/{c.name}"]).alias("node"))
                  for c in node.children if c.weight > 0])
        .cast("array<struct<path:string,weight:double,node:int>>")
        for path, node in nodes])
    shards = F.array(*[F.lit(node.shard).cast("int") for _, node in nodes])
    return children, shards, max(path.count("/") for path, _ in nodes) - 1


def with_shard(docs: DataFrame, tree: Node, *, key: str = "doc_id",
               name: str = "shard") -> DataFrame:
    """Add the int column ``name``: the shard of each row, decided by its key and the tree.

    Equal keys share a shard; null keys count as one key.  A shard of weight 0
    takes no rows.  A column of that name is replaced.
    """
    if not tree.weight > 0:
        raise ValueError("no shard of the tree has a weight above 0")
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    children, shards, levels = _choices(tree)

    def wait(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, child.getField("path")), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child.getField("weight")).alias(
            "wait"), child.getField("node").alias("node"))

    def descend(node: Column, _: Column) -> Column:
        first = F.array_min(F.transform(F.get(children, node), wait))
        return F.coalesce(first.getField("node"), node)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.lit(0), descend)
    return docs.withColumn(name, F.get(shards, leaf))
