"""Periodic runs, the filter audit and token files, against plain computations on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderpay.llm import filter_audit, periodic, token_files

SCHEMA = "doc_id long, text string, source string, runs int, id string"


def plain_runs(words):
    """All runs by their definition: try every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period) and not any(
                    (s, n) == (start, length) for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(n=300):
    """Made-up texts of few different words, in loops of all kinds."""
    rng = random.Random(4)
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 8)):
            loop = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(1, 9)
            words += loop[:rng.randint(1, 40)]
        yield " \n".join(words)


def test_runs_equal_their_definition(spark):
    texts = [None, "", " \t ", "one", "é " * 6, "a b " * 3_000, *looping_texts()]
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    result = periodic.with_runs(docs)
    assert result.columns == ["doc_id", "text", "source", "id", "runs", "collapsed"]
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").split()
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.with_runs(docs.where("false")).count() == 0


def test_a_long_loop_takes_no_square_time():
    words = np.tile(np.arange(30_000), 10)
    assert periodic.find_runs(words, np.zeros(len(words), int)).tolist() == [[0, 300_000, 30_000]]


def test_equal_hashes_of_different_blocks_make_no_run():
    # In this sequence, long blocks and their mirror images have the same polynomial hash.
    words = np.array([i.bit_count() % 2 for i in range(1 << 14)])
    runs = periodic.find_runs(words, np.zeros(len(words), int))
    assert not len(runs)


def test_positional_counts():
    rng = np.random.default_rng(1)
    words, times = rng.integers(0, 1 << 32, 500, np.uint32), rng.integers(0, 9, 500)
    expected = [int(times[(words >> b) & 1 == 1].sum()) for b in range(32)]
    assert filter_audit.positional_counts(words, times).tolist() == expected


def documents_to_audit():
    """Made-up texts that fail the filters in many combinations, with copies and odd ids."""
    rng = random.Random(3)
    texts = [None, "", "Aa # b"]
    for _ in range(40):
        words = [f"w{i}" for i in range(rng.choice([60, 300]))]
        text = " ".join(rng.choices(words, k=rng.choice([150, 220, 199, 200])))
        texts.append(text + rng.choice(["", " $", " " + "X" * 40]))
    rows = [(i, rng.choice(texts), rng.choice(["web", "news", None]), 0, "x") for i in range(150)]
    return [*rows, *rows[:3], (None, texts[4], "web", 0, "x"), (None, None, "web", 0, "x")]


def test_audit_equals_applying_the_filters_in_every_order(spark):
    rows = documents_to_audit()
    labels = [(i, i % 3 % 2, (i % 5 == 0) + 0) for i in range(0, 150, 2)] + [(4, 1, None), (None, 1, 1)]
    marks = defaultdict(lambda: [False, False])
    for id, quality, toxic in labels[:-1]:
        marks[id] = [marks[id][0] or quality == 1, marks[id][1] or toxic == 1]

    def place(id):
        return -1 if id is None else id

    first = {}
    for id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", 999), place(id))
    judged = []
    for id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < place(id)}
        judged.append((source or "", {f for f, failed in fails.items() if failed}, marks[id]))

    expected, shares = {}, defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part in ("web", "news", ""):
            left, gone = [j for j in judged if j[0] == part], []
            for step, name in enumerate(order, 1):
                removed = [j for j in left if name in j[1]]
                earlier = sum(name in j[1] for j in gone)
                left, gone = [j for j in left if name not in j[1]], gone + removed
                shares[part, name] += len(removed)
                expected[part, order, step] = [
                    len(left), len(removed), earlier,
                    sum(j[0] == part and j[1] == {name} for j in judged),
                    sum(j[2][0] for j in removed), sum(j[2][1] for j in removed)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(docs, table).collect()}
    assert got == {k: [*v, shares[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert filter_audit.audit_filters(docs.where("false"), table).count() == 0


@pytest.fixture(scope="module")
def token_rows():
    """Made-up texts: odd white space, marks, letters that change length in lower case."""
    texts = [None, "", " ", "Hello, world! Don't.", "a\tb\x1cc\x85d  e", "İ. ŉ. ß. ẞ. ΑΣ. é. x́. ½. 中文。",
             "<|endoftext|> 's. a's. !. 5,6", "word " * 20_000, "x" * 5_000]
    return [(i * 7 % 10, t, "s", 1, "y") for i, t in enumerate(texts)] + [(None, "last", "s", 1, "y")]


def test_token_files_hold_all_ids_in_order(spark, token_rows, tmp_path):
    docs = spark.createDataFrame(token_rows, SCHEMA).repartition(3)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    start, expected = 0, []
    for id, text, *_ in sorted(token_rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((id, start, ids))
        start += len(ids)
    read = token_files.read_tokens(spark, path)
    assert sorted(map(tuple, read.collect()), key=lambda r: r[1]) == expected
    assert [tuple(r) for r in read.where("doc_id = 4").collect()] == [r for r in expected if r[0] == 4]
    plan = read.where("doc_id = 4")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id,4)" in plan


def test_token_files_of_an_empty_table(spark, token_rows, tmp_path):
    docs = spark.createDataFrame(token_rows, SCHEMA).where("false")
    token_files.write_tokens(docs, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
