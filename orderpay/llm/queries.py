"""The operators applied to a folder of tables; each takes (spark, folder).

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.  Where a result compares texts or token ids, it holds their
digests instead of the content.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    html_text,
    language,
    neighbours,
    packing,
    passages,
    periodic,
    quality,
    sharding,
    simhash,
    token_files,
)
from orderpay.llm.common import number_rows
from orderpay.sources.tables import read_table, table_path
from orderpay.storage import scratch_path

QUERY_STEP = 100
REGIONS, RACKS, SHARDS = 3, 2, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name))


def held_out(parts: int, part: int, id: str = "doc_id") -> Column:
    """True for the ids kept back from learning, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % parts == part, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    return neighbours.nearest(_table(spark, folder, "embeddings"),
                              F.col("vec_id") % QUERY_STEP == 0)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """Learned from the documents and labels that are not held out."""
    kept_back = held_out(3, 1)
    return quality.train(docs.where(~kept_back), labels.where(~kept_back))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it was held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, _table(spark, folder, "labels"))
    return quality.with_quality(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document has and loses, and a digest of the words it keeps."""
    cut = passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"),
                                  keep_spacing=False)
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and the document that stays for it."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return html_text.extract_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and component of near copies."""
    return simhash.near_copies(_table(spark, folder, "documents"), shingle=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    encoded = bpe.encode(_table(spark, folder, "documents"))
    return bpe.decode(encoded).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, and whether it was held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out(4, 2)))
    return language.with_language(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.accepted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, its place there, and its shard once there is one more."""
    docs = _table(spark, folder, "documents")
    tree = sharding.build_tree(REGIONS, RACKS, SHARDS)
    placed = sharding.with_shard(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law")), tree)
    numbered = number_rows(placed, docs.count(), ["shard"], ["doc_id"], "slot")
    return sharding.with_shard(numbered, sharding.add_shard(tree), name="grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to sorted ORC files; their places and checksums, read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path)
    checksum = F.pandas_udf(_ids_crc32, "long")
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"),
        checksum("token_ids").alias("ids_crc32"))


def _ids_crc32(token_ids: pd.Series) -> pd.Series:
    return token_ids.map(lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its most repetitive run, and digests of the rest.

    The run repeated most often (length by period) is described by ``start``, ``length``,
    ``period`` and ``exponent_milli``; of equal ones the first counts.  ``docs`` has
    ``doc_id`` and ``text``.
    """
    found = periodic.with_runs(docs.select("doc_id", "text"))
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_most.start")).alias("start"), F.col("_most.length").alias("length"),
        (-F.col("_most.period")).alias("period"),
        F.expr("_most.length * 1000 div -_most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"),
                                      _table(spark, folder, "labels"))
