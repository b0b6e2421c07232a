"""The corpus pipeline, stage by stage, on documents made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows that each stage returns, the stored documents first."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(3, 7))) for _ in range(3000)]
    text = {i: " ".join(rng.choices(words, k=120)) for i in range(400)}
    text |= {i: text[i] + " zorgle" for i in range(0, 400, 5)} | {1000 + i: text[1] for i in range(30)} | {2000: "too short", 2001: None}
    rows = [(i, t, "en", f"src{i % 2}", 7, "clash") for i, t in text.items()]
    rows.append(rows[1])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_id int, `group` string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), [rows]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
        found.append(docs.collect())
    return found


def ids(rows) -> list[int]:
    return sorted(r[0] for r in rows)


def test_each_filter_drops_what_it_should(stages):
    stored, good, clean, distinct, *_ = stages
    assert not {2000, 2001} & set(ids(good)) and len(good) >= 0.95 * len(stored)
    assert all((i % 5 == 0 and i < 400) is False for i in ids(clean)) and len(clean) >= len([i for i in ids(good) if i % 5 or i >= 400])
    assert ids(distinct) == sorted({i for i in ids(clean) if i < 1000})


def test_mixing_and_packing_take_all_that_is_left(stages):
    *_, distinct, mixed, packed = stages
    assert set(ids(mixed)) <= set(ids(distinct))
    assert {r.doc_id for r in packed} == set(ids(mixed))
