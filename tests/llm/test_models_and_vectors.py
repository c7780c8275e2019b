"""Classifiers by held-out accuracy; vectors and archives against brute force. All rows are made up."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tabforge.llm import quality, toxic_spans, vector_links, vector_search, web_archives

DOCS = "doc_id long, text string, source string, lang string"


def prose(rng, n: int) -> str:
    return " ".join("".join(rng.choice(list("aeiolnrst"), rng.integers(2, 7))) for _ in range(n))


def test_quality_separates_held_out_junk(spark):
    rng = np.random.default_rng(1)
    rows = [(i, prose(rng, 80).upper().replace(" ", "!! ") if i % 4 == 0 else prose(rng, 80), "s", "en") for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, None, None), (401, "", "s", "en")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    weights = quality.fit_quality(docs, labels)
    score = quality.quality_score(weights, F.col("text"), F.col("source"), F.col("lang"))
    for row in docs.select("doc_id", score.alias("score")).where("doc_id >= 200").collect():
        assert (row.score >= 0.5) == (row.doc_id < 400 and row.doc_id % 4 > 0)
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None


def test_long_lines_are_tagged_as_one_chain():
    rng = np.random.default_rng(4)
    words = [b"w%d" % n for n in rng.integers(0, 50, 1500)]
    tagger = toxic_spans.Tagger(rng.normal(0, 2, (1 << toxic_spans.FEATURE_BITS) + 1), np.array([[0.8, -0.8], [-0.5, 0.9]]))
    short, found, none = tagger.tag([b"w1 w2\n\nw3", b"w4\n" + b" ".join(words), b""])
    scores = np.array([tagger.known[w] for w in words])
    whole, _ = toxic_spans.marginals(scores, np.array([len(words)]), tagger.moves)
    assert (len(short), len(found), len(none)) == (3, 1501, 0)
    assert np.abs(found[1:] - whole).max() < 1e-4


def test_toxic_words_are_found_with_their_places(spark):
    rng = np.random.default_rng(2)
    # "grobian" and "lump" stand for insults.
    rows = [(i, f"{prose(rng, 30)} {'Grobian!' if i % 10 else 'lump'} {prose(rng, 9)}" if i % 5 == 0 else prose(rng, 40),
             None, None) for i in range(800)]
    docs = spark.createDataFrame(rows + [(800, None, None, None), (801, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxic_spans.fit_spans(docs, labels)
    found = docs.select("doc_id", "text", toxic_spans.toxicity(model, F.col("text")).alias("t")).where("doc_id >= 600")
    for row in found.collect():
        toxic = row.doc_id < 800 and row.doc_id % 5 == 0
        assert (row.t.score >= 0.7) == toxic
        if toxic:
            assert {row.text[s.start:s.end] for s in row.t.spans} & {"Grobian!", "lump"}
    assert toxic_spans.fit_spans(docs, labels.where("toxic = 0")) is None


def vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 8))
    points[100:160] = points[0] + rng.normal(size=(60, 8)) * 0.25
    points[200:220] = points[1]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(300, None), (301, []), (302, [0.0] * 8), (303, [None] * 8), (304, [float("nan")] * 8), (305, [float("inf")] * 8)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")


def test_search_finds_the_best_products(spark):
    points, table = vectors(spark)
    points = np.vstack([points, np.zeros(8)])
    ids = np.append(np.arange(300), 302)
    found = {}
    for row in vector_search.top_inner_products(table, table.where("vec_id % 7 = 0").union(table.where("vec_id = 7")), 5, pivots=4, sample=50).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id))
    assert found.keys() == {i for i in ids if i % 7 == 0}
    for query, got in found.items():
        scores = points @ points[ids == query][0]
        best = [i for _, i in sorted((-round(s, 9), i) for s, i in zip(scores, ids) if i != query)][:5]
        assert [i for _, i in sorted(got)] == best


def test_links_and_components_are_complete(spark):
    points, table = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    lowest = np.arange(300)
    for _ in range(300):
        lowest = np.where(linked, lowest, 300).min(axis=1)
    for row in vector_links.linked_vectors(table, 0.95, pivots=5).collect():
        expected = (linked[row.vec_id].sum() - 1, lowest[row.vec_id]) if row.vec_id < 300 else (0, row.vec_id)
        assert (row.n_links, row.component_id) == expected


def test_archives_give_the_pages_back(spark):
    long = "<p>ü</p>" * 40
    rows = [(3, "http://a.example/ü x\r\ny", long), (1, None, long), (None, "u", long), (2, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", "x\r\n\r\ny" * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archives.write_archives(pages)
    got = {r.page_id: r for r in web_archives.read_archives(index).collect()}
    for page_id, _, html in rows:
        raw, revisit = (html or "").encode(), html == long and page_id != 1
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert row.payload == (None if revisit else raw)
    assert web_archives.read_archives(index.where("page_id = 6")).count() == 1


def test_neighbouring_records_share_a_read():
    places = [("a", 0, 10), ("a", 12, 10), ("a", 90, 10), ("b", 0, 10)]
    assert list(web_archives.joined_ranges(places, gap=5, most=100)) == [(0, 2), (2, 3), (3, 4)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert vector_search.top_inner_products(none, none, 5).collect() == []
    assert vector_links.linked_vectors(none, 0.95).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(pages)).collect() == []
