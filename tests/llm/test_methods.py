"""The corpus operators' methods against brute force, exact round trips and held-out rows. Texts are made up."""

import io
import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import components, hmm, mixing, packing, quality, simhash, toxicity, vectors, warc, wrappers


def test_fingerprints_within_the_threshold_share_an_anchor():
    rng = np.random.default_rng(1)
    prints = rng.integers(-2 ** 63, 2 ** 63 - 1, 300)
    bits = np.array([rng.choice(64, 2, replace=False) for _ in prints])
    others = prints ^ (np.int64(1) << bits[:, 0]) ^ (np.int64(1) << bits[:, 1])
    at = [{} for _ in range(2)]
    for side, values in enumerate((prints, others)):
        for row, anchor in zip(*simhash.anchors_of(values, 2)):
            at[side].setdefault(row, set()).add(anchor)
    assert all(at[0][i] & at[1][i] for i in range(len(prints)))


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(10, 40)]
    links = spark.createDataFrame(path + star + [(5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(10, 40)}


def test_repeated_windows_against_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=n)) + "\nx y\nx y" for n in (0, 1, 2, 3, 9, 30, 200) for _ in range(4)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("a")})
    found = {r.row.doc_id: r.n_repeat_words for r in quality.with_statistics(df, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        starts = [k for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1]
        assert found[i] == len({k + d for k in starts for d in range(3)})


def test_outliers_of_a_source_are_rejected(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(5000)]
    clean = [(i, " ".join(rng.choices(words, k=150))) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in rng.choices(words, k=150))) for i in range(60)]
    df = spark.createDataFrame(clean + junk, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("a")})
    kept = {r.row.doc_id for r in quality.quality_verdicts(df, ["doc_id"]).where("kept").collect()}
    assert kept == {i for i, _ in clean}


def test_words_that_are_toxic_only_together(spark):
    # Each of the four words is as common in toxic as in other texts.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiouklmn", k=5)) for _ in range(400)]
    pairs = [(("bora", "tuvi"), 1), (("zenk", "gulp"), 1), (("bora", "gulp"), 0), (("zenk", "tuvi"), 0)]
    rows = [(i, " ".join(rng.sample([*rng.choices(words, k=40), *pairs[i % 4][0]], 42)), pairs[i % 4][1]) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(toxicity.labelled_documents(df, df))
    scored = df.where(toxicity.held_out(5, 0)).select("toxic", (toxicity.toxicity_score(model, F.col("text")) >= 0.5).cast("int").alias("p"))
    assert scored.where("toxic <> p").count() <= 0.02 * scored.count()


def test_toxic_terms_are_learnt(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeiouklmn", k=5)) for _ in range(400)]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=40)
        if i % 6 == 0:
            text[rng.randrange(40)] = "zorgle" + rng.choice("abc")
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(toxicity.labelled_documents(df, df))
    scored = df.where(toxicity.held_out(5, 0)).select("toxic", (toxicity.toxicity_score(model, F.col("text")) >= 0.5).cast("int").alias("p"))
    assert scored.where("p <> toxic").count() == 0


def test_packing_leaves_little_space():
    rng = np.random.default_rng(4)
    histogram = np.bincount(np.minimum(rng.lognormal(5.5, 1, 5000).astype(int) + 1, 2048), minlength=2049)
    plan = packing.plan_sequences(histogram)
    used = Counter()
    for parts, times in plan:
        assert sum(parts) <= 2048 and times > 0
        for n in parts:
            used[n] += times
    assert all(used[n] == histogram[n] for n in range(2049))
    least = -(-int(histogram @ np.arange(2049)) // 2048)
    assert sum(times for _, times in plan) <= 1.01 * least + 1


def test_word_ids_equal_those_of_whole_texts():
    letters = "abdstrevmlABİıŉſßéÉ'012²½ \n\t\r\x1c\x85\xa0\xad.,!?_#<|>αΣς你\u0301ﬁ\U0001f600\0"
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(list(letters), size=n)) for n in random.integers(0, 30, 3000)]
    texts += ["a <|endoftext|> b", "<|startoftext|>", "x<|endoftext|><|endoftext|>Y <|ENDOFTEXT|>"]
    texts += ["Don't stop!! café, naïve... x#y 12,5% ###…. é, A B c <|endoftext|> \U0001f600! 'tis |", "", None, " \n "]
    texts += [f"a{chr(i)}b {chr(i)}1 x{chr(i)}" for i in range(1, 0x250)]
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    expected = [found.ids for found in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    ids_of = packing.WordIds(packing.read_tokenizer())
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in ids_of(texts)] == expected


def test_targets_stop_at_the_limit():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 1000})
    assert targets["a"] == 30 and abs(sum(targets.values()) - 2010) < 1e-6 and abs(targets["b"] - 2 * targets[None]) < 1e-6


def test_forward_recursion_against_all_paths():
    rng = np.random.default_rng(6)
    unit = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hmm.Model(unit(rng.random(3), 0), unit(rng.random((3, 3)), 1), unit(rng.random((4, 3)), 0))
    texts = [np.array([0, 3, 1, 2]), np.array([2]), np.array([1, 1])]
    for text, score in zip(texts, model.log10_likelihood(texts)):
        total = sum(model.start[p[0]] * np.prod([model.step[a, b] for a, b in zip(p, p[1:])]) * np.prod(model.emit[text, list(p)])
                    for p in product(range(3), repeat=len(text)))
        assert abs(score - np.log10(total)) < 1e-9


def test_archives_are_read_side_by_side(spark, scratch):
    pages = spark.createDataFrame([(i, "http://a.org", f"<p>{i}</p>") for i in range(60)], "page_id long, url string, html string")
    archives = warc.write_archives(pages.repartition(3), scratch, max_bytes=1)
    found = warc.read_archives(archives, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert archives.count() == 60 and len(found) >= 0.8 * archives.count() and sum(r["count"] for r in found) == 60


def test_archive_round_trip_and_damage():
    pages = [(1, "http://a.org/é x", b"<p>one</p>\r\n\r\n"), (2, None, b""), (3, "http://a.org", b"x" * 200_000)]
    data = b"".join(warc.record_bytes(i, url, body, None, "2026-01-01T00:00:00Z") for i, url, body in pages)
    assert [r.payload for r in warc.read_records(io.BytesIO(data), 7)] == [body for *_, body in pages]
    for damaged in (data[:-9], data[:60] + b"\0" + data[61:]):
        try:
            list(warc.read_records(io.BytesIO(damaged)))
            assert False, "damage went unnoticed"
        except (ValueError, warc.zlib.error):
            pass


def test_wrappers_mark_repeats_and_options():
    items = lambda html: [[g, n > 1, False] for g, n in wrappers.fold(wrappers.page_tokens(html)[0])]
    one = items("<ul><li>a<li>b</ul><article><p>x</article>")
    two = items("<ul><li>a</ul><article><h1>t</h1><p>x<p>y</article>")
    merged = wrappers.align(one, two)
    assert [(item[0][0], item[1], item[2]) for item in merged] == [
        ("ul", False, False), ("li", True, False), ("/ul", False, False), ("article", False, False),
        ("h1", False, True), ("p", True, False), ("/article", False, False)]


def test_two_tight_groups_within_range_are_linked(spark):
    rng = np.random.default_rng(8)
    middle = np.zeros((2, 16))
    middle[0, 0], middle[1, :2] = 1, (0.95, 0.3122)
    rows = [(i, (middle[i % 2] + rng.normal(0, 0.003, 16)).tolist()) for i in range(140)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(139, 0)}


def test_large_groups_do_not_hide_missed_pairs(spark):
    # Sixty vectors that all link, found; twenty pairs, none of them found.
    unit = np.eye(21)
    rows = [(i, f"{i}", 1, unit[0].tolist()) for i in range(60)] + [(60 + i, f"{60 + i}", 1, unit[1 + i // 2].tolist()) for i in range(40)]
    points = spark.createDataFrame(rows, "point long, digest string, copies long, unit array<double>")
    counts = spark.createDataFrame([(i, 59) for i in range(60)], "point long, linked long")
    assert vectors.measured_recall(points, counts, 0.9) == 0


def test_outliers_of_a_rare_language_are_rejected(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(5000)]
    clean = [(i, " ".join(rng.choices(words, k=150)), "en" if i < 300 else "es") for i in range(320)]
    junk = [(1000 + i, " ".join(w + "###" for w in rng.choices(words, k=150)), "es") for i in range(5)]
    df = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string").withColumn("source", F.lit("a"))
    kept = {r.row.doc_id for r in quality.quality_verdicts(df, ["doc_id"]).where("kept").collect()}
    assert kept == {i for i, *_ in clean}


def test_fitting_toxicity_takes_little_memory_of_the_driver(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiouklmn", k=5)) for _ in range(400)]
    rows = [(i, " ".join([*rng.choices(words, k=40), *["zorgle"] * (i % 2)]), i % 2) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tracemalloc.start()
    model = toxicity.fit(toxicity.labelled_documents(df, df))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.buckets) and most < 8e6
