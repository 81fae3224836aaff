"""Text operators on small rows, with odd ones among them, against plain computations."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderpay.llm import bpe, common, exact_dedup, packing, passages, sharding, simhash

SCHEMA = "doc_id long, text string, _text string, n_words int"


def odd_rows(n=60):
    """Made-up texts: repeats, shared passages, nulls, empty and very long ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    shared = [" ".join(rng.choices(words, k=45)) for _ in range(3)]
    texts = [None, "", "   ", None, "one", "one", "a b " * 5_000, "x" * 50_000, "\0 \0", "é  ü\n\n ñ"]
    for i in range(n):
        texts.append("  ".join(rng.choices([*shared, *words, "\n"], k=rng.randint(1, 12)))
                     if i % 7 else texts[-3])
    return [(i, t, "other", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id(docs, empty):
    groups = defaultdict(list)
    for id, text, *_ in odd_rows():
        groups[text or ""].append(id)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_dedup.copy_groups(docs).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids}
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_repeated_rows_leave_one(spark):
    same = spark.createDataFrame([(1, "t", "a", 1)] * 3 + [(None, "u", "a", 1)] * 2, SCHEMA)
    assert Counter(r.text for r in exact_dedup.drop_copies(same).collect()) == {"t": 1, "u": 1}


def test_filters_do_not_fill_up(spark, monkeypatch):
    # Many times the rows of one slice: some texts have copies, the others hardly ever look like it.
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", 1_000)
    docs = spark.range(8_000).selectExpr("id AS doc_id", "if(id % 10 = 0, 'same', 'text ' || id) AS text")
    tested, total = exact_dedup._tested(docs, "doc_id", "text")
    suspects = {r.id for r in tested.where("maybe").collect()}
    assert total == 8_000 and suspects >= set(range(0, 8_000, 10))
    assert len(suspects) - 800 < 0.1 * 7_200
    got = exact_dedup.copy_groups(docs).groupBy("group_size", "kept").count().collect()
    assert sorted(map(tuple, got)) == [(1, True, 7_200), (800, False, 799), (800, True, 1)]


@pytest.mark.parametrize("most", [0, 8_000_000])
def test_rows_with_maps_are_deduplicated(spark, monkeypatch, most):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_KEYS", most)
    docs = spark.sql("SELECT 1L AS doc_id, 't' AS text, named_struct('m', map('a', id)) AS size, id AS digest "
                     "FROM range(4)")
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == 1


def remove_windows(rows):
    seen, result = set(), {}
    for id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - passages.WINDOW + 1):
            window = b" ".join(words[i:i + passages.WINDOW])
            if window in seen:
                gone[i:i + passages.WINDOW] = [True] * passages.WINDOW
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        result[id] = (len(words), sum(gone), kept)
    return result


def test_repeated_passages_match_a_plain_search(docs, empty):
    expected = remove_windows(odd_rows())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text)
           for r in passages.remove_repeats(docs, keep_spacing=False).collect()}
    assert got == expected and sum(v[1] for v in got.values()) > 1_000
    before = {r[0]: r[1] for r in odd_rows()}
    for r in passages.remove_repeats(docs).collect():
        assert b" ".join((r.text or "").encode().split()).decode() == expected[r.doc_id][2]
        assert r.n_removed or r.text == before[r.doc_id]
        assert r["_text"] == "other"
    assert passages.remove_repeats(empty).count() == 0


def test_a_common_phrase_in_many_surroundings(spark):
    rng = random.Random(9)
    filler = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    shared, rows = filler(16), []
    for i in range(4_000):
        before = [*filler(9), *shared[:8]] if i % 50 == 0 else filler(17)
        after = [*shared[8:], *filler(9)] if i % 100 == 0 else filler(17)
        rows.append((i, " ".join([*before, *"all rights are reserved by us".split(), *after]), "", 0))
    docs = spark.createDataFrame([*rows, *rows[:300]], SCHEMA).repartition(3)
    got = {(r.doc_id, r.n_words, r.n_removed, r.text)
           for r in passages.remove_repeats(docs, keep_spacing=False).collect()}
    expected = remove_windows(rows)
    assert got == {(i, *v) for i, v in expected.items()}
    assert sum(v[1] > 0 for v in expected.values()) == 39


def test_a_common_anchor_is_judged_as_it_streams():
    read = []

    def batches():
        for i in range(50):
            read.append(i)
            yield pd.DataFrame({"anchor": 7, "content": [2 * i, 2 * i + 1, 2 * i + 1], "id": 1,
                                "doc": [3 * i, 3 * i + 1, 3 * i + 2], "at": 0, "first": 0,
                                "windows": 1, "known": False})

    judged = passages._judge_anchors(batches())
    first = next(judged)
    assert len(read) == 1
    rows = pd.concat([first, *judged])
    assert sorted(rows["doc"]) == list(range(150))
    assert sorted(rows["doc"][rows["known"]]) == list(range(2, 150, 3))


def test_a_phrase_in_most_documents_is_spread_over_tasks(spark, monkeypatch):
    # Made-up texts around one stock phrase; every fifth repeats the surroundings of another one.
    monkeypatch.setattr(passages, "SAMPLED", 1)
    monkeypatch.setattr(passages, "FREQUENT", 50)
    phrase = " ".join(f"stock{i}" for i in range(15))
    rng = random.Random(8)
    rows = []
    for i in range(300):
        around = random.Random(i - i % 5 if i % 5 == 4 else i)
        before, after = (" ".join(f"v{around.randrange(9_999)}" for _ in range(12)) for _ in range(2))
        rows.append((i, f"{rng.random()} {before} {phrase} {after} {rng.random()}", "", 0))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    texts = docs.selectExpr("doc_id AS id", "doc_id AS doc", "text")
    frequent = passages.frequent_anchors(texts)
    found = texts.mapInPandas(passages._find_stretches(frequent), passages.STRETCH).toPandas()
    assert len(frequent) and not found["anchor"].isin(frequent).any()
    assert found["anchor"].value_counts().max() <= 2
    got = {(r.doc_id, r.n_words, r.n_removed, r.text)
           for r in passages.remove_repeats(docs, keep_spacing=False).collect()}
    assert got == {(i, *v) for i, v in remove_windows(rows).items()}


def test_repeated_rows_keep_the_first_occurrence(spark):
    words = [f"u{i}" for i in range(90)]
    rows = [(1, " ".join(words[:60]), "", 0), (2, " ".join([*words[10:45], *words[60:]]), "", 0)]
    docs = spark.createDataFrame([rows[0], rows[1], rows[0], rows[1]], SCHEMA).repartition(4)
    got = [(r.doc_id, r.n_words, r.n_removed, r.text)
           for r in passages.remove_repeats(docs, keep_spacing=False).collect()]
    assert sorted(got) == sorted((i, *v) for i, v in remove_windows(rows).items() for _ in range(2))


def test_matching_statistics():
    automaton = passages.SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2, 4])
    automaton.add([5, 1, 2])
    assert list(automaton.matches([1, 2, 4, 5, 1, 2, 3, 9])) == [1, 2, 3, 1, 2, 3, 3, 0]


def test_near_fingerprints_form_components(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for c in centres[:10]:
        for _ in range(30):
            prints.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), False)))
    held = np.array(sorted(prints), np.uint64)
    rows = [(int(p),) for p in held.view(np.int64)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long")).collect()
    near = {(i, j) for i in range(len(held)) for j in range(i)
            if bin(int(held[i] ^ held[j])).count("1") <= 3}

    def groups(pairs):
        root = list(range(len(held)))
        for a, b in sorted(pairs) * 2:
            a, b = root[a], root[b]
            root = [min(a, b) if r in (a, b) else r for r in root]
        return root

    place = {p: i for i, p in enumerate(held.view(np.int64).tolist())}
    found = {(place[r.a], place[r.b]) for r in links}
    assert all((max(p), min(p)) in near for p in found)
    assert groups(found) == groups(near)


def test_few_keys_join_all_fingerprints_within_three_bits():
    one = np.random.default_rng(4).integers(0, 1 << 63, dtype=np.uint64)
    flips = [sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(64), n)]
    prints = (one ^ np.array(flips, np.uint64)).view(np.int64)
    keys = pd.concat(simhash._keys(iter([pd.DataFrame({"fingerprint": prints})])))
    shared = keys["key"].isin(keys["key"][keys["fingerprint"] == prints[0]])
    assert set(keys["fingerprint"][shared]) == set(prints.tolist())
    assert not keys.duplicated().any()
    assert keys.groupby("fingerprint").size().max() <= 33


def test_near_copies_of_odd_rows(docs, empty):
    rows = simhash.near_copies(docs).collect()
    same = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(odd_rows()) and same[1] == same[2] == same[3] == 0 and same[5] == 4
    kept = [r.doc_id for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(kept) == sorted(set(same.values()))
    assert simhash.near_copies(empty).count() == 0


def test_near_copies_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    rows = [(1, texts[0]), (None, texts[0].upper()), (None, texts[1]), (None, texts[2]),
            (None, texts[2].upper()), (7, texts[3]), (7, texts[0] + " "), (7, texts[4]),
            (7, texts[4].upper())]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_copies(docs).collect()]
    assert Counter(kept) == Counter(
        [(1, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4])])


def test_fingerprint_is_the_majority_of_bits():
    hashes = simhash.shingle_hashes("A b c d e f " * 700, 3)
    bits = [sum(int(h) >> k & 1 for h in hashes) * 2 > len(hashes) for k in range(64)]
    assert simhash.majority_bits(hashes) == sum(1 << k for k, b in enumerate(bits) if b)
    assert list(simhash.shingle_hashes("One TWO", 3)) == list(simhash.shingle_hashes("one two", 3))


def test_encoding_round_trip(docs, empty):
    to_ids = bpe.load_encoder(bpe.ranks_path())
    spaced = [(1_000, " ", "other", None), (1_001, " hello", "other", None)]
    texts = {r[0]: r[1] or "" for r in [*odd_rows(), *spaced]}
    rows = bpe.decode(bpe.encode(docs.union(docs.sparkSession.createDataFrame(spaced, SCHEMA)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == to_ids(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()
    assert bpe.encode(empty).count() == 0


def test_words_can_be_encoded_one_by_one():
    to_ids, rng = bpe.load_encoder(bpe.ranks_path()), random.Random(1)
    parts = ["a", "b ", "1", " ", "  ", "\n", "\x1c", "!", "é", "'s", "\xa0", "\0", "½", " $", "　"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        words = bpe.spaced_words(text)
        assert "".join(words) == text and [i for w in words for i in to_ids(w)] == to_ids(text)


def test_packing_places_every_token_once(docs, empty):
    to_ids = bpe.load_encoder(bpe.ranks_path())
    rows = packing.pack_documents(docs, capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for id, text, *_ in odd_rows():
        ids = np.array([*to_ids(text or ""), packing.END], "<u4")
        at = 0
        for number, r in enumerate(sorted(pieces[id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack_documents(empty).count() == 0


def test_fullest_combination_matches_all_combinations():
    rng = random.Random(2)
    for _ in range(200):
        counts = dict(Counter(rng.choices(range(1, 30), k=rng.randint(0, 7))))
        room, sums = rng.randint(0, 60), {0}
        for n in Counter(counts).elements():
            sums |= {s + n for s in sums}
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_a_new_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(6_000).withColumnRenamed("id", "doc_id")
    tree = sharding.build_tree(3, 2, 4)
    more = sharding.add_shard(tree)
    placed = sharding.with_shard(ids, tree)
    for grown in (more, sharding.add_shard(more)):
        name = f"grown{len(grown.children)}"
        placed = sharding.with_shard(placed, grown, name=name)
    rows = placed.collect()
    assert all(r.grown4 in (r.shard, 24) and r.grown5 in (r.grown4, 25) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.4 * min(sizes.values())


def test_numbers_are_gapless_within_groups(spark):
    rows = [(i % 3 if i % 2 else None, i // 4) for i in range(9_000)]
    numbered = common.number_rows(spark.createDataFrame(rows, "g int, k int").where("g is not null"),
                                  9_000, ["g"], ["k"], "n").collect()
    for g in range(3):
        own = sorted(r.n for r in numbered if r.g == g)
        assert own == list(range(len(own)))


def test_more_text_gives_more_word_shards(spark, monkeypatch):
    monkeypatch.setattr(bpe, "SHARD_BYTES", 1_000)
    few, many = (spark.range(n).selectExpr("'ten bytes.' AS text") for n in (1_000, 10_000))
    assert (bpe.word_shards(few, "text"), bpe.word_shards(many, "text")) == (10, 100)
    assert bpe.word_shards(few.where("false"), "text") == 8
    rows = spark.range(300).selectExpr("id AS doc_id", "'word' || id || ' and ' || id % 7 AS text")
    decoded = bpe.decode(bpe.encode(rows)).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {
        r.doc_id: r.text for r in rows.collect()}


def test_weights_move_rows_only_between_changed_and_unchanged_subtrees(spark):
    def tree(*weights):
        return sharding.Node("root", tuple(
            sharding.Node(f"region{i}", (sharding.Node("shard", shard=i, own_weight=w),))
            for i, w in enumerate(weights)))

    keys = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before, after, none = (
        {r.doc_id: r.shard for r in sharding.with_shard(keys, tree(*w)).collect()}
        for w in ((1, 2, 1), (1, 4, 1), (1, 0, 1)))
    shares = Counter(before.values())
    assert all(abs(shares[s] / 20_000 - w / 4) < 0.02 for s, w in enumerate((1, 2, 1)))
    assert all(after[k] == 1 for k in before if before[k] != after[k])
    assert 1 not in none.values() and all(none[k] == s for k, s in before.items() if s != 1)
    with pytest.raises(ValueError, match="weight"):
        sharding.with_shard(keys, tree(0, 0))
