"""The language of a text, word by word, with shorter and shorter letter groups for unknown words.

A known word costs minus the logarithm of its share of all words, in each
language. A word that no language knows costs the mean over its letter groups
of the greatest length of which any language knows one, down to single letters.
What a language doesn't know costs more than anything that it knows. The text's
language is the one with the least cost per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.storage import stored
from eventide.llm.tallies import partial_counts
from eventide.llm.toxicity import held_out
from eventide.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def word_counts(text: str | None) -> Counter:
    """The lower-cased words of a whole text: runs of letters, in any script."""
    found = Counter(LETTERS.findall((text or "").lower()))
    # The pattern also lets numbers such as superscripts pass, which aren't letters.
    for word in [w for w in found if not w.isascii() and not any(map(str.isalpha, w))]:
        del found[word]
    return found


@dataclass
class LanguageModel:
    """What each language knows: costs by word (size 0) and by letter group (its size)."""

    languages: list[str]
    sizes: np.ndarray
    units: np.ndarray
    costs: np.ndarray


class Reader:
    """Scores texts; remembers the costs of up to ``remembered`` words met lately."""

    def __init__(self, model: LanguageModel, remembered: int = 100_000):
        self.remembered = remembered
        self.languages = model.languages
        self.longest = int(model.sizes.max(initial=0))
        self.costs = np.concatenate([model.costs, np.empty((remembered, len(model.languages)), dtype=np.float32)])
        self.model_rows, self.rows = len(model.costs), len(model.costs)
        self.known: list[dict[str, int]] = [{} for _ in range(self.longest + 1)]
        for row, (size, unit) in enumerate(zip(model.sizes.tolist(), model.units)):
            self.known[size][unit] = row
        self.met: dict[str, int] = {}

    def _meet(self, words: list[str]) -> None:
        """Work out the costs of new words; :meth:`predict` sees to it that there is room for them."""
        rows, sizes = [], []
        for word in words:
            padded, found = f" {word} ", []
            for size in range(self.longest, 0, -1):
                known = self.known[size]
                found = [known[g] for i in range(len(padded) - size + 1) if (g := padded[i:i + size]) in known]
                if found:
                    break
            rows += found
            sizes.append(len(found))
        size = np.array(sizes)
        costs = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        if rows:
            starts = np.concatenate([[0], np.cumsum(size[size > 0])[:-1]])
            costs[size > 0] = np.add.reduceat(self.costs[rows], starts, axis=0) / size[size > 0, None]
        self.costs[self.rows:self.rows + len(words)] = costs
        self.met.update(zip(words, range(self.rows, self.rows + len(words))))
        self.rows += len(words)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and its share of 1 when each language weighs its mean probability of a word."""
        counts = word_counts(text)
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        weights = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
        total = np.zeros(len(self.languages))
        words, known = list(counts), self.known[0]
        for i in range(0, len(words), self.remembered):
            part = words[i:i + self.remembered]
            if self.rows + len(part) > len(self.costs):
                self.met.clear()
                self.rows = self.model_rows
            self._meet([w for w in part if w not in known and w not in self.met])
            total += weights[i:i + self.remembered] @ self.costs[[known[w] if w in known else self.met[w] for w in part]]
        mean = total / weights.sum()
        share = 10 ** (mean.min() - mean)
        best = int(mean.argmin())
        return self.languages[best], float(share[best] / share.sum())


def learn(docs: DataFrame, least_share: float = 1e-5, longest: int = 5) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) whose lang isn't null.

    All words are counted. The model keeps those that make up ``least_share`` of
    a language's words or more, and likewise for the letter groups of each size
    up to ``longest``. So a language has at most ``1 / least_share`` entries of a
    size, however large the corpus.
    """
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ({(lang, w): n for w, n in word_counts(text).items()}
                 for batch in batches for lang, text in zip(batch["lang"], batch["text"]))
        return partial_counts(found, ["lang", "unit"])

    texts = docs.where("lang is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    whole = stored(texts.mapInPandas(words, "lang string, unit string, n long").groupBy("lang", "unit").agg(F.sum("n").alias("n")),
                   "language-words")
    # A word's letter groups include a space before and after it.
    padded = F.concat(F.lit(" "), "unit", F.lit(" "))
    groups = whole.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(longest)))).where(F.char_length(padded) >= F.col("size"))
    groups = groups.select("lang", "size", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length(padded) - F.col("size") + 1), lambda i: F.substring(padded, i, F.col("size")))).alias("unit"))
    parts = groups.groupBy("lang", "size", "unit").agg(F.sum("n").alias("n"))
    units = stored(whole.select("lang", F.lit(0).alias("size"), "unit", "n").unionByName(parts), "language-units")
    totals = units.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    known = (units.join(F.broadcast(totals), ["lang", "size"]).where(share >= least_share)
             .select("lang", "size", "unit", F.log10(share).alias("log_share")).toPandas())
    languages = sorted(known["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(0, int), np.zeros(0, object), np.zeros((0, 0), np.float32))
    table = known.pivot(index=["size", "unit"], columns="lang", values="log_share")[languages]
    costs = -table.fillna(np.log10(least_share) - 1).to_numpy(dtype=np.float32)
    return LanguageModel(languages, table.index.get_level_values(0).to_numpy(), table.index.get_level_values(1).to_numpy(object), costs)


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The kept columns of ``docs`` (column text) as the struct ``row``, with ``language`` and ``score``.

    A text that is null or has no letter gets the language ``und`` and score 0,
    as does every text if nothing was learned.
    """
    @F.pandas_udf("language string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for batch in texts:
            yield pd.DataFrame([reader.predict(t) for t in batch], columns=["language", "score"])

    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    return docs.select(row, predicted(F.col("text").cast("string")).alias("p")).select("row", "p.language", "p.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = learn(docs.where(~held_out(4, 2)))
    return with_language(docs.withColumn("held_out", held_out(4, 2)), model, ["doc_id", "held_out"]).select(
        "row.doc_id", "row.held_out", F.col("language").alias("lang_pred"), "score")
