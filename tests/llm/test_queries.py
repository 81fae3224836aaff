"""The ready-made queries and the corpus pipeline over a small made-up folder of tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from orderpay.llm import bpe, queries


def made_up_documents():
    """Prose and junk, exact and near copies, shared passages, nulls and empty texts."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "river stone green walk house light".split() for b in ("", "s", "ly", "ing")]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " ", None]
    for i in range(240):
        text = " ".join(rng.choices(words, k=rng.randint(30, 120))) + "."
        if i % 6 == 0:
            text = " ".join(rng.choices(["BUY", "n0w!!", "$$$", "cheap"], k=60))
        elif i % 10 == 1:
            text = f"{text} {passage}"
        texts.append(text)
    texts += [texts[12], texts[12], texts[13] + " more", "Ein kurzer Text."]
    return [(i, t, ("en", "de", None)[i % 3], "web", len(t or ""), i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                "n_words int, quality string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("$$$" not in (t or "$$$")), 0) for i, t, *_ in rows if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(400)]
    spark.createDataFrame([*vectors, (400, None), (401, [0.0] * 4)], "vec_id long, embedding array<float>").write.parquet(
        f"{path}/embeddings.parquet")
    return str(path)


def documents(folder, spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_fingerprints_and_components(spark, folder):
    prints = {}
    for id, text in documents(folder, spark).items():
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in range(4):  # the smallest id spreads along links
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_copies(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_digests_of_copies_tokens_and_passages(spark, folder):
    texts = documents(folder, spark)
    sha = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert {r.doc_id: r.text_sha256 for r in queries.exact_copies(spark, folder).collect()} == sha
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    encoding = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe._ranks(path), special_tokens={})
    expected = set()
    for id, text in texts.items():
        ids = encoding.encode_ordinary(text)
        expected.add((id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha[id]))
    assert set(map(tuple, queries.token_round_trip(spark, folder).collect())) == expected
    for r in queries.documents_without_repeats(spark, folder).collect():
        assert r.n_words == len(texts[r.doc_id].split())
        if not r.n_removed:
            joined = " ".join(texts[r.doc_id].split())
            assert r.kept_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_shards_slots_and_growth(spark, folder):
    texts = documents(folder, spark)
    slots = defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("query, parts, part", [("document_quality", 3, 1), ("document_languages", 4, 2)])
def test_held_out_documents_and_scores(spark, folder, query, parts, part):
    rows = getattr(queries, query)(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(str(i).encode()) % parts == part for i in documents(folder, spark)}
    assert all(0 <= r.score <= 1 for r in rows)


def test_default_search_finds_nearly_all_neighbours(spark, folder):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding and any(r.embedding)}
    nearest = {(q, v) for q in vectors if q % 100 == 0 for v in sorted(
        (o for o in vectors if o != q), key=lambda o: np.linalg.norm(vectors[o] - vectors[q]))[:10]}
    got = {(r.query_id, r.vec_id) for r in queries.nearest_vectors(spark, folder).collect()}
    assert len(got & nearest) >= 0.9 * len(nearest) == 36


def test_pipeline_applies_every_stage_to_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] >= left[3] == left[4] > 0
    # Columns that share a name with a stage's own ones keep their values.
    assert docs.where(F.col("n_words") != F.col("doc_id")).count() == docs.where("quality != 'x'").count() == 0
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
