"""Exact deduplication by two passes over Bloom filters.

Texts are known by their SHA-256 digests, which are written once with their
ids.  The first pass counts how often each bit of a Bloom filter is hit and keeps
the bits hit by two or more rows.  The second pass tests every row against
those bits: a row that misses one cannot have a copy and passes straight
through; only the others are shuffled, to be compared by digest.  All of it is
built from Spark's own functions.

A filter that every task can hold would fill up as the table grows and let all
rows through.  So the hash space is cut into slices of about ``SLICE_ROWS``
rows, and each slice has its own two passes with a filter of its own.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from orderpay.llm.common import materialize
from orderpay.storage import scratch_path

BITS_PER_ROW = 16
SLICE_ROWS = 1 << 24  # its filter has at most 8 million words with bits hit twice: 128 MB
PARTS = 1 << 12  # the finest slicing
BIG_GROUPS = 1_000
MAX_BROADCAST_KEYS = 8_000_000  # of 8 bytes each


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256))


def _bits(digest: str) -> list[Column]:
    """The two bits of a row within its filter word."""
    return [F.shiftrightunsigned(F.xxhash64(digest), k).bitwiseAND(F.lit(63)).cast("int")
            for k in (32, 42)]


def _one_bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def repeated_bits(rows: DataFrame) -> DataFrame:
    """The filter: per ``word``, the bits (``seen_twice``) that several rows hit."""
    hits = rows.select("word", F.explode(F.array_distinct(F.array(*_bits("digest")))).alias("bit"))
    return (
        hits.groupBy("word", "bit").agg(F.count(F.lit(1)).alias("hits"))
        .where("hits > 1")
        .groupBy("word").agg(F.bit_or(_one_bit(F.col("bit"))).alias("seen_twice"))
    )


def _tested(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """``id``, ``digest`` and ``maybe`` (may have a copy) of each row, and the number of rows."""
    part = F.shiftrightunsigned(F.xxhash64("digest"), 52)
    rows = materialize(
        docs.select(F.col(id).alias("id"), _digest(text).alias("digest"))
        .withColumn("part", part).sortWithinPartitions("part"), "digests")
    total = rows.count()
    slices = min(PARTS, max(1, math.ceil(total / SLICE_ROWS)))
    words = 1 << max(6, math.ceil(math.log2(max(1, total / slices * BITS_PER_ROW / 64))))
    first, second = _bits("digest")
    mask = _one_bit(first).bitwiseOR(_one_bit(second))
    path = scratch_path(docs.sparkSession, "possible-copies")
    for n in range(slices):
        own = rows.where(F.col("part").between(n * PARTS // slices, (n + 1) * PARTS // slices - 1))
        own = own.withColumn("word", F.xxhash64("digest").bitwiseAND(F.lit(words - 1)))
        own.join(F.broadcast(repeated_bits(own)), "word", "left").select(
            "id", "digest",
            F.coalesce(F.col("seen_twice").bitwiseAND(mask) == mask, F.lit(False)).alias("maybe"),
        ).write.mode("append").parquet(path)
    schema = StructType([rows.schema["id"], *StructType.fromDDL("digest binary, maybe boolean")])
    return docs.sparkSession.read.schema(schema).parquet(path), total


def _with_group(suspects: DataFrame, total: int) -> DataFrame:
    """Add ``keep`` and ``size`` of each row's group.

    A big group would gather in one task.  There are fewer than ``BIG_GROUPS`` of more
    than a thousandth of all rows, so these go to every task instead.
    """
    groups = suspects.groupBy("digest").agg(
        F.max("id").alias("keep"), F.count(F.lit(1)).alias("size"))
    is_big = F.col("size") > total // BIG_GROUPS
    big = F.broadcast(groups.where(is_big))
    return suspects.join(big, "digest").unionByName(
        suspects.join(big, "digest", "left_anti").join(groups.where(~is_big), "digest"))


def copy_groups(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical; null counts as empty.  The row with the
    largest id of a group stays.  A null id stays only where the whole group
    has none, and rows that share both text and id are marked alike.  Other
    columns, whatever their names, are left out.
    """
    tested, total = _tested(docs, id, text)
    alone = tested.where("not maybe").select(
        "id", "digest", F.col("id").alias("keep"), F.lit(1).cast("long").alias("size"))
    grouped = _with_group(tested.where("maybe").drop("maybe"), total)
    return alone.unionByName(grouped).select(
        F.col("id").alias(id),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _comparable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_comparable(f.dataType) for f in kind)
    if isinstance(kind, ArrayType):
        return _comparable(kind.elementType)
    return not isinstance(kind, (MapType, VariantType))


def drop_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    Every column is kept as it is.  Rows that share text and id count as
    copies too, and exactly one of them stays.  The rows to drop are chosen by id
    and digest.  Up to ``MAX_BROADCAST_KEYS`` of them, every task knows their hashes, and
    only rows with such a hash are shuffled; beyond that, all rows are.
    """
    tested, total = _tested(docs, id, text)
    grouped = _with_group(tested.where("maybe").drop("maybe"), total).where("size > 1")
    stays = F.col("id").eqNullSafe(F.col("keep"))
    decided = materialize(
        grouped.groupBy("id", "digest", stays.alias("stays")).agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1 or not stays").drop("rows"), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("own_id"),
                       _digest(text).alias("own_digest"))
    clear = []
    if decided.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(decided.select(F.xxhash64("id", "digest").alias("key")).distinct())
        keyed = rows.withColumn("key", F.xxhash64("own_id", "own_digest"))
        clear = [keyed.join(keys, "key", "left_anti").select("row")]
        rows = keyed.join(keys, "key", "left_semi")
    judged = rows.join(decided, F.col("own_id").eqNullSafe(F.col("id")) & (
        F.col("own_digest") == F.col("digest")), "left")
    # Only rows that repeat both id and text still have to be reduced to one.
    order = F.xxhash64(*[F.col("row").getField(f.name) for f in docs.schema if _comparable(f.dataType)])
    repeated = judged.where("stays").groupBy("own_id", "own_digest").agg(
        F.max_by("row", order).alias("row"))
    kept = [*clear, judged.where("stays is null").select("row"), repeated.select("row")]
    return reduce(DataFrame.unionByName, kept).select("row.*")
