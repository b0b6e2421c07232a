"""Spelling groups against all pairs of words. All words are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm.spelling import count_words, number_nodes, variant_groups


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_all_pairs(words: dict[str, int], times: int) -> set[tuple]:
    close = {w: [o for o in words if near(w, o)] for w in words}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best is not None and words[best] >= times * words[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(close[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    pick = random.Random(seed)
    words = {"".join(pick.choices("abé", k=pick.randint(0, 7))): pick.choice([1, 2, 5, 11, 30, 160, 900]) for _ in range(500)}
    words |= {"x" * 3000: 40, "x" * 3001: 7, "x" * 2999 + "y": 3}
    table = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long").repartition(7)
    assert {tuple(r) for r in variant_groups(table).collect()} == by_all_pairs(words, 5)


def test_each_beginning_has_one_number(spark):
    words = ["", "a", "ab", "abc", "abd", "b", "ba", "bab", "bb", "é"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = number_nodes(spark.createDataFrame([(w,) for w in words], "word string"), "nodes").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    numbers = {}
    for r in rows:
        for size, node in enumerate(r.nodes):
            assert numbers.setdefault(r.word[:size], node) == node
    assert len(set(numbers.values())) == len(numbers)
    assert sorted(words) == [r.word for r in sorted(rows, key=lambda r: r.nodes[-1])]


def test_words_of_texts(spark):
    texts = [("Élan ÀBCDEF abcdef-ABCDEF_abcdefg",), (None,), ("",), ("abcdeЖfghijk 123456 ÷×ABCD",)]
    docs = spark.createDataFrame(texts, "text string").withColumn("word", F.lit("clash")).withColumn("n", F.lit("clash"))
    found = {(r.word, r.n) for r in count_words(docs, 6, 1).collect()}
    assert found == {("Àbcdef", 1), ("abcdef", 2), ("abcdefg", 1), ("fghijk", 1), ("÷×abcd", 1)}
    assert {r.word for r in count_words(docs, 6, 2).collect()} == {"abcdef"}


def test_no_words(spark):
    assert variant_groups(count_words(spark.createDataFrame([], "text string"))).collect() == []
