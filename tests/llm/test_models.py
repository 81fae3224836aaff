"""Learned and searching operators: accuracy on held-out texts, exact search, page texts."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderpay.llm import html_text, language, neighbours, quality


def test_quality_is_learned_from_positives_alone(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices("the a of house river walks green slowly and".split(), k=80)) + "."
    bad = lambda: " ".join(w + "!!$$" for w in rng.choices("buy now cheap".split(), k=80))
    texts = [good() if i % 4 else bad() for i in range(1_200)]
    docs = spark.createDataFrame([*enumerate(texts), (1_200, None), (1_201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(600) if i % 4], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 4) for i in range(600, 1_200))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 1_202
    assert quality.train(docs, labels.where("false")) is None
    assert quality.with_quality(docs, None).where("score = 1").count() == 1_202


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    words = {"en": "the house is on that hill with this".split(),
             "de": "das Haus ist auf einem Hügel und schön".split(),
             "fr": "la maison est sur une colline très près".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(600)
            for lang in [list(words)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 450"))
    got = language.with_language(docs.where("doc_id >= 450"), model).collect()
    assert all(r.language.lang == r.lang and 0 <= r.language.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",)], "text string")
    assert {r.language.lang for r in language.with_language(odd, model).collect()} == {"und"}
    assert language.train(docs.where("false")) is None


def test_a_rare_language_is_learned(spark):
    rng = random.Random(7)
    words = {"en": "the house is on that hill with this".split(),
             "fi": "talo on tuolla mäellä ja se näyttää kauniilta".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(60_000)
            for lang in ["en" if i % 6_000 else "fi"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ("en", "fi")
    rare = language.with_language(docs.where("lang = 'fi'"), model).collect()
    assert [r.language.lang for r in rare] == ["fi"] * 10


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    held = rng.normal(size=(900, 6)).round(1).tolist() + [[1.0] * 6] * 300
    odd = [None, [], [0.0] * 6, [math.nan] * 6, [math.inf] * 6, [None] * 6, [1.0, 2.0]]
    return [*enumerate(held), *((5_000 + i, v) for i, v in enumerate(odd))]


def test_factor_one_searches_exactly(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, factor=1, shard_rows=400).collect()
    known = np.array([v for _, v in vectors[:1_200]])
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1_200, 50))
    for query, near in got.items():
        away = np.sqrt(((known - known[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1_200), away)) if i != query][:10]
        assert [i for i, _ in near] == order
        assert np.allclose([s for _, s in near], away[order], rtol=1e-12)


@pytest.mark.parametrize("scale", [1.0, 1e-120, 1e150])
def test_a_leaf_is_compared_with_all_queries_at_once(monkeypatch, scale):
    rng = np.random.default_rng(6)
    held = np.r_[rng.normal(size=(3_000, 12)), np.ones((500, 12))] * scale
    ids, asked = np.arange(len(held)), np.arange(0, len(held), 10)
    compared, compare = [], neighbours.Search._compare
    monkeypatch.setattr(neighbours.Search, "_compare",
                        lambda self, rows, who: (compared.append(len(rows)), compare(self, rows, who)))
    tree = neighbours.build(held, ids, rng)
    search = neighbours.Search(held, ids, held[asked], asked, np.full(len(asked), np.inf), 10, 1.0)
    search.run(tree)
    assert sum(compared) == 2 * len(held)
    away = neighbours.distances(held[asked], held)
    away[np.arange(len(asked)), asked] = np.inf
    nearest = np.lexsort((np.broadcast_to(ids, away.shape), away), axis=1)[:, :10]
    assert np.array_equal(search.away, np.take_along_axis(away, nearest, 1))
    real = np.isfinite(search.away)
    assert np.array_equal(search.found[real], nearest[real])


def test_queries_skip_shards_out_of_reach():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(50, 16)) * 10
    held = (centres[:, None] + rng.normal(size=(50, 40, 16))).reshape(-1, 16)
    shards = neighbours.ShardMap.of_sample(list(held), 20_000, 500, 1.0)
    places = shards.shards(pd.Series(list(held)), pd.Series(np.full(len(held), -1.0)))
    assert places.map(len).eq(1).all() and places.str[0].nunique() >= 40
    asked = held[::40]
    away = np.sort(neighbours.distances(asked, held), axis=1)[:, 10]
    visited = shards.shards(pd.Series(list(asked)), pd.Series(away))
    assert visited.map(len).mean() < 0.25 * places.str[0].nunique()
    for query, reach, near in zip(asked, away, visited, strict=True):
        inside = np.flatnonzero(neighbours.distances(query[None], held)[0] <= reach)
        assert set(places[inside].str[0]) <= set(near)


def test_copies_of_one_vector_get_several_shards():
    sample = [np.ones(4)] * 600 + list(np.random.default_rng(1).normal(size=(400, 4)))
    shards = neighbours.ShardMap.of_sample(sample, 100_000, 5_000, 1.1)
    assert len(shards.shards(pd.Series(sample[:1]), pd.Series([-1.0]))[0]) >= 12


def test_vectors_are_shuffled_as_stored_and_compared_in_double_precision(spark, vectors, monkeypatch):
    shuffled, search = [], neighbours._search_shards
    monkeypatch.setattr(neighbours, "_search_shards",
                        lambda rows, *rest: (shuffled.append(rows.schema["v"].dataType), search(rows, *rest))[1])
    near = {}
    for kind in ("array<float>", "array<double>"):
        table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").selectExpr(
            "vec_id", f"CAST(embedding AS {kind}) AS embedding")
        near[kind] = sorted(map(tuple, neighbours.nearest(
            table, F.col("vec_id") % 50 == 0, factor=1, shard_rows=400).collect()))
    assert [t.simpleString() for t in shuffled] == ["array<float>"] * 2 + ["array<double>"] * 2
    assert len(near["array<float>"]) == 240 and near["array<float>"] == near["array<double>"]


def test_fewer_vectors_than_asked_for(spark, vectors):
    few = spark.createDataFrame(vectors[:4] + vectors[-7:], "vec_id long, embedding array<double>")
    assert neighbours.nearest(few, F.lit(True)).count() == 12
    assert neighbours.nearest(few.where("false"), F.lit(True)).count() == 0


PROSE = "This sentence belongs to the article and is long enough to count. " * 4
PAGES = {
    "": "",
    "plain words": "plain words",
    f"<body><nav><a href=/>Home</a></nav><article><h1>Top &amp; more</h1><p>{PROSE}<p>Two\n  lines<br>"
    "here</article><footer>Imprint</footer>": f"Top & more\n{PROSE.strip()}\nTwo lines here",
    f"<div><a href=1>One</a> <a href=2>Two</a></div><div><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p>"
    "<div class='reader comments'><p>First!</p></div></div><form>Mail <input></form>":
        f"Title\n{PROSE.strip()}\n{PROSE.strip()}",
    f"<script>var a = '<p>no</p>';</script><p>{PROSE}</p>": PROSE.strip(),
    "<div>" * 4_000 + "deep": "deep",
}


@pytest.mark.parametrize("attributes", [
    'class="content with-sidebar"', 'style="overflow:hidden"', 'class="overflow-hidden"',
    'aria-hidden="false"', 'id=share-price', 'data-role="banner"', 'hidden="until-found"'])
def test_wrappers_keep_their_article(attributes):
    for tag in ("article", "section"):
        page = f"<div {attributes}><{tag}><p>{PROSE}</p></{tag}></div>"
        assert html_text.main_text(page) == PROSE.strip()


@pytest.mark.parametrize("attributes", [
    'class="wide Sidebar"', "id=comments", "role='banner'", "hidden", 'hidden=""',
    'style="color:red; display: none"'])
def test_named_and_hidden_parts_are_left_out(attributes):
    page = f"<article><p>{PROSE}</p><div {attributes}><p>Not this. {PROSE}</p></div></article>"
    assert html_text.main_text(page) == PROSE.strip()


LINKS = "<ul><li><a href=/1>First</a></li><li><a href=/2>Second</a></li></ul>"
TEASER = "<div><h3><a href=/3>Another story</a></h3><p>It is told in a few words.</p></div>"


@pytest.mark.parametrize("tag", ["main", "article"])
def test_link_lists_and_teasers_in_an_article_are_left_out(tag):
    page = (f"<{tag}>{LINKS}<h1>Title</h1><section><p>{PROSE}</p><p>Short.</p>bare<p>{PROSE}</p>{LINKS}"
            f"</section><section><h2>Notes</h2><p>See <a href=/4>there</a>.</p></section>{TEASER}</{tag}>")
    assert html_text.main_text(page).split("\n") == [
        "Title", PROSE.strip(), "Short.", "bare", PROSE.strip(), "Notes", "See there."]


def test_bare_text_and_short_paragraphs_beside_the_densest_part_stay():
    page = (f"<div>{LINKS}Bare words <b>in bold</b><div><p>{PROSE}</p><p>{PROSE}</p></div>"
            f"<p>The end.</p>{TEASER}</div>")
    assert html_text.main_text(page).split("\n") == [
        "Bare words in bold", PROSE.strip(), PROSE.strip(), "The end."]


@pytest.mark.parametrize("name", ["comments-section", "cookie-notice", "site-footer", "comment-list"])
def test_parts_of_longer_names_count_where_the_main_text_is_elsewhere(name):
    note = f'<div class="{name}"><p>Not this, however long. {PROSE}</p><p>Nor this.</p></div>'
    paragraphs = f"<p>{PROSE}</p><p>{PROSE}</p>"
    for page in (f"<article>{paragraphs}{note}</article>", f"<body>{note}<div>{paragraphs}</div></body>",
                 f'<div class="page-with-comments"><div>{paragraphs}</div>{note * 3}</div>'):
        assert html_text.main_text(page).split("\n") == [PROSE.strip()] * 2


def test_stray_quotes_are_part_of_their_tag():
    page = f"""<article><p title=don't>{PROSE}<p><img alt="5" wide">It's <b x='>'>"fine"</b></article>"""
    assert html_text.main_text(page).split("\n") == [PROSE.strip(), 'It\'s "fine"']


def test_linked_sources_under_a_heading_stay():
    page = f"<article><p>{PROSE}</p><p>{PROSE}</p><h2>Sources</h2>{LINKS}</article>"
    assert html_text.main_text(page).split("\n")[2:] == ["Sources", "First", "Second"]


def test_many_unclosed_and_stray_tags_take_no_square_time():
    start = time.perf_counter()
    page = "<b>" * 40_000 + "</i><p>x</p>" * 40_000
    assert html_text.main_text(page) == "\n".join("x" * 40_000)
    assert time.perf_counter() - start < 20


def test_page_text(spark):
    for page, text in PAGES.items():
        assert html_text.main_text(page) == text
    rows = spark.createDataFrame([(None, "kept"), *((p, "kept") for p in PAGES)], "html string, text string")
    got = html_text.extract_text(rows).collect()
    assert sorted(r.text for r in got) == sorted(["", *PAGES.values()])


def test_only_letters_make_a_language(spark):
    texts = ["½", "²", "Ⅷ", "5 !", "", None, "5 é"]
    model = language.train(spark.createDataFrame(
        [(i, "the house and the river " * (i + 1), "en") for i in range(5)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, language string")
    got = language.with_language(docs, model).collect()
    assert [r.language.lang for r in got] == ["und"] * 6 + ["en"]


def test_the_sample_of_all_languages_is_bounded(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "fit", lambda features, *_: seen.append(len(features)))
    docs = spark.range(6_000).selectExpr("id AS doc_id", "'text ' || id AS text", "'l' || id % 30 AS lang")
    language.train(docs, language_rows=100, sample_rows=600)
    assert 450 < seen[0] < 750
