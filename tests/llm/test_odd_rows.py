"""Every corpus operator on odd rows and on empty tables. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hmm, mixing, packing, quality, simhash, toxicity, urls, vectors, warc, wrappers

LONG = " ".join(f"w{i % 997}" for i in range(30_000))
# Column names that the operators also use for their own results.
DOCS = "doc_id long, text string, lang string, source string, size long, `group` string, copies int"
ROWS = [(1, None, None, None, None, None, None), (2, "", "en", "a", 1, "g", 1), (3, "A b c d", "en", "a", 1, "g", 1),
        (4, "a B  c\td", "en", None, 1, "g", 1), (5, LONG, None, "b", 1, "g", 1), (5, LONG, None, "b", 1, "g", 1),
        (None, "x y", "en", "b", 1, "g", 1)]


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(request.param, DOCS)


def test_quality(docs):
    found = {(r.row.doc_id, r.n_words, r.base_failed, r.kept) for r in quality.quality_verdicts(docs, docs.columns).collect()}
    assert found == ({(1, 0, True, False), (2, 0, True, False), (3, 4, True, False), (4, 4, True, False),
                      (5, 30_000, True, False), (None, 2, True, False)} if docs.count() else set())


def test_simhash(docs):
    rows = simhash.near_duplicates(docs, docs.columns).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.group, []).append(r.row.doc_id)
    assert sorted(map(len, groups.values())) == ([1, 2, 2, 2] if rows else [])


def test_toxicity(docs, spark):
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.labelled_documents(docs, labels))
    scores = [r.s for r in docs.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_mixing(docs):
    rows = mixing.mixed(docs, docs.columns).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)


def test_packing(docs):
    rows = packing.pack_documents(docs, packing.read_tokenizer()).collect()
    used = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 for n in used.values())
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}


def test_language_model(docs):
    rows = hmm.score_documents(docs.withColumn("held_out", toxicity.held_out(7, 2))).collect()
    assert len(rows) == docs.count() and all(np.isfinite(r.score) and r.score <= 1e-9 for r in rows)


PAGE = ('<html><body><nav><a href="/">Home</a></nav><article><h1>T &amp; U</h1><p>One <b>two</b><p>three'
        '<script>var t="</p>"</script></article><div class="comments"><p>First!</p></div></body></html>')
PAGES = [(1, None, None), (2, "no scheme", ""), (3, "http://A.com/de/1?x=1", PAGE), (4, "http://b.org", PAGE), (4, "http://b.org", PAGE)]


@pytest.fixture(params=[PAGES, []], ids=["odd", "empty"])
def pages(spark, request):
    return spark.createDataFrame(request.param, "page_id long, url string, html string")


def test_page_texts(pages):
    found = {r.page_id: r.text for r in wrappers.extract_texts(pages).collect()}
    assert found == ({1: "", 2: "", 3: "T & U\nOne two\nthree", 4: "T & U\nOne two\nthree"} if pages.count() else {})


def test_urls(pages):
    found = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(pages).collect()}
    assert found == ({1: ("", "", None), 2: ("", "", None), 3: ("a.com", "/de/1", "com/de/"), 4: ("b.org", "", None)} if pages.count() else {})


def test_archives(pages, scratch):
    os.makedirs(scratch, exist_ok=True)
    rows = warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    size = len(PAGE)
    assert len(rows) == pages.count()
    assert found == ({(1, 0, "revisit", 2), (2, 0, "response", None), (3, size, "revisit", 4), (4, size, "response", None)} if rows else set())


@pytest.mark.parametrize("rows", [
    [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [1.0, 0.1]), (7, [1.0, 0.1]),
     (8, [2.0, 0.3]), (9, [-1.0, 0.0]), (10, [1.0, 0.1, 0.0])], []], ids=["odd", "empty"])
def test_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {i: (2, 6) if i in (6, 7, 8) else (0, i) for i, _ in rows}
