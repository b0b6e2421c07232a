"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their five-letter beginnings,
hashed into buckets. The model adds a weight for each term present and a
product of two short vectors for each pair of terms, so that it can learn
combinations which separate weights miss. It is fitted on a bounded sample of
the labelled documents, with the terms that tell the classes apart there, alone
or together with another term.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha1
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
KNOWN_WORDS = 200_000


class Terms:
    """The hashed terms of texts; remembers the terms of recent words."""

    def __init__(self) -> None:
        self._of: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        found: set[int] = set()
        for word in set(LETTERS.findall((text or "").lower())):
            terms = self._of.get(word)
            if terms is None:
                if len(self._of) >= KNOWN_WORDS:
                    self._of.clear()
                terms = (crc32(word.encode()) % BUCKETS,)
                if len(word) > 5:
                    terms += (crc32(f"{word[:5]}-".encode()) % BUCKETS,)
                self._of[word] = terms
            found.update(terms)
        return np.fromiter(found, dtype=np.int64, count=len(found))


@dataclass
class FactorizationMachine:
    """Weights of the chosen term buckets (sorted), their vectors, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, terms: np.ndarray) -> float:
        """The probability of a document with these terms being toxic."""
        if len(self.buckets):
            at = np.searchsorted(self.buckets, terms).clip(max=len(self.buckets) - 1)
            at = at[self.buckets[at] == terms]
        else:
            at = np.zeros(0, dtype=np.int64)
        v = self.vectors[at]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -40, 40))))


def terms_column(text: Column) -> Column:
    """The term buckets of each whole text (null: none)."""
    @F.pandas_udf("array<int>")
    def terms_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for batch in texts:
            yield pd.Series([terms(t) for t in batch])

    return terms_of(text.cast("string"))


def _z(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """How far the shares of toxic and of clean documents with something differ, in standard errors."""
    rate = (toxic + clean) / sum(totals)
    return np.abs(toxic / totals[0] - clean / totals[1]) / np.sqrt(rate * (1 - rate) * (1 / totals[0] + 1 / totals[1]) + 1e-9)


def _places(buckets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives, for a document's terms, their places among ``buckets``."""
    table = np.full(BUCKETS, -1)
    table[buckets] = np.arange(len(buckets))

    def places(terms: np.ndarray) -> np.ndarray:
        at = table[terms]
        return at[at >= 0]

    return places


def telling_terms(terms: list[np.ndarray], toxic: np.ndarray, count: int = 4096, paired: int = 2048) -> np.ndarray:
    """The buckets whose presence tells toxic from other documents, alone or in a pair.

    At most ``count`` buckets are chosen alone. Of the others, the ``paired``
    most frequent are also counted two by two, since words that mean nothing
    alone can be toxic together. Pairs are many, so they must differ more clearly.
    """
    totals = int(toxic.sum()), int((~toxic).sum())
    if not min(totals):
        return np.zeros(0, dtype=np.int64)
    seen = np.zeros((2, BUCKETS), dtype=np.int32)
    for t, is_toxic in zip(terms, toxic):
        seen[0 if is_toxic else 1, t] += 1
    often = seen[0] + seen[1]
    z = np.where(often >= 3, _z(*seen, totals), 0)
    alone = np.argsort(-z, kind="stable")[:count]
    alone = alone[z[alone] >= 5]
    often[alone] = 0
    frequent = np.sort(np.argsort(-often, kind="stable")[:paired])
    frequent = frequent[often[frequent] >= 10]
    column = _places(frequent)
    together = np.zeros((2, len(frequent), len(frequent)), dtype=np.float32)
    for side, of_class in enumerate((toxic, ~toxic)):
        rows = np.flatnonzero(of_class)
        for i in range(0, len(rows), 1000):
            found = [column(terms[r]) for r in rows[i:i + 1000]]
            present = np.zeros((len(found), len(frequent)), dtype=np.float32)
            present[np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)] = 1
            together[side] += present.T @ present
    np.einsum("kii->ki", together)[:] = 0
    telling = [(_z(together[0, i], together[1, i], totals) >= 8).any() for i in range(len(frequent))]
    return np.union1d(alone, frequent[np.array(telling, dtype=bool)])


def fit(labelled: DataFrame, factors: int = 4, rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit on all rows of ``labelled``, as :func:`labelled_documents` chooses them.

    An executor does the fitting; the driver receives the finished model only.
    """
    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            model = fit_rows(pd.concat(rows), factors, rounds, rate, decay)
            yield pd.DataFrame({"buckets": [model.buckets], "weights": [model.weights], "vectors": [model.vectors.ravel()], "bias": [model.bias]})

    found = (labelled.select("label", "of_class", "terms").repartition(1)
             .mapInPandas(fitted, "buckets array<long>, weights array<double>, vectors array<double>, bias double").first())
    if found is None:
        return fit_rows(pd.DataFrame({"label": [], "of_class": [], "terms": []}), factors)
    return FactorizationMachine(np.array(found.buckets, dtype=np.int64), np.array(found.weights, dtype=float),
                                np.array(found.vectors, dtype=float).reshape(-1, factors), found.bias)


def fit_rows(rows: pd.DataFrame, factors: int = 4, rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit on rows (label, of_class, terms), whose order does not matter.

    The weights are fitted by gradient descent (Adam), and the bias is then moved
    to the classes' shares among all labels. Without both classes the model gives
    every text the rate of toxic documents seen (0 for none).
    """
    every = rows.groupby("label")["of_class"].max()
    # Copies of a document count once; otherwise all of their words would seem to tell something.
    distinct = {(label, sha1(np.sort(t)).digest()): (label, t) for label, t in zip(rows["label"], rows["terms"])}
    distinct = [distinct[key] for key in sorted(distinct)]
    y = np.array([label for label, _ in distinct], dtype=float)
    terms = [t for _, t in distinct]
    del rows, distinct
    buckets = telling_terms(terms, y == 1)
    share = float(y.mean()) if len(y) else 0.0
    bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    random = np.random.default_rng(7)
    w, v = np.zeros(len(buckets)), random.normal(0, 0.01, (len(buckets), factors))
    if len(buckets):
        found = list(map(_places(buckets), terms))
        at, doc = np.concatenate(found), np.repeat(np.arange(len(found)), [len(t) for t in found])
        known = [np.array([bias]), w, v]
        first, second = [np.zeros_like(x) for x in known], [np.zeros_like(x) for x in known]
        for step in range(1, rounds + 1):
            b, w, v = known
            sums = np.stack([np.bincount(doc, v[at, k], minlength=len(y)) for k in range(factors)], axis=1)
            squares = np.bincount(doc, (v[at] ** 2).sum(axis=1), minlength=len(y))
            z = b[0] + np.bincount(doc, w[at], minlength=len(y)) + 0.5 * ((sums ** 2).sum(axis=1) - squares)
            off = (1 / (1 + np.exp(-z.clip(-40, 40))) - y) / len(y)
            part = off[doc]
            by_vector = np.stack([np.bincount(at, part * (sums[doc, k] - v[at, k]), minlength=len(w)) for k in range(factors)], axis=1)
            slopes = [np.array([off.sum()]), np.bincount(at, part, minlength=len(w)) + decay * w, by_vector + decay * v]
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g ** 2
                known[i] = known[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
        prior = np.log(every[1] / every[0]) - np.log(share / (1 - share))
        bias, w, v = float(known[0][0] + prior), known[1], known[2]
    return FactorizationMachine(buckets, w, v, bias)


def toxicity_score(model: FactorizationMachine, text: Column) -> Column:
    """The model's probability for each whole text (null: as for an empty one)."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for batch in texts:
            yield pd.Series([model.score(terms(t)) for t in batch], dtype="float64")

    return score(text.cast("string"))


def labelled_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> DataFrame:
    """Training rows (label, of_class, terms): documents with a label, except a fifth held out by the id's checksum.

    Of each class, the ``max_rows`` labels with the lowest hash of their id are
    used, so only that many documents are looked up, whatever the corpus holds.
    ``of_class`` is the number of labels of the class.
    """
    marks = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(5, 0)).groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("label")))
    clean, toxic = (marks.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for label in (0, 1))
    chosen = clean.unionByName(toxic).join(F.broadcast(marks.groupBy("label").agg(F.count("*").alias("of_class"))), "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "of_class", terms_column(F.col("text")).alias("terms"))


def held_out(parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every stored document, from the labelled ones not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
