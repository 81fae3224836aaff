"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, decides on all of
them, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm import exact_dedup, packing, passages, quality, simhash
from orderpay.llm.common import materialize
from orderpay.llm.queries import quality_model
from orderpay.sources.tables import read_table, table_path


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row, so that no column clashes with one that is added."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other, and repeated rows alike.
    """
    model = quality_model(docs, read_table(spark, table_path(sf_dir, "labels")))
    return quality.with_quality(_packed(docs), model, name="quality").where("quality >= 0.5").select(
        "row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id.

    Null and empty texts are equal; repeated rows leave one.
    """
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with near fingerprints.

    Texts without words are near each other.
    """
    return simhash.drop_near_copies(docs, shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and count the characters anew.

    Texts that lose nothing stay as they are, null included.
    """
    cut = passages.remove_repeats(_packed(docs))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences; a text without tokens takes one place."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
