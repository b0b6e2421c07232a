"""Scoring texts with a hidden Markov language model.

Frequent words are symbols of their own; the others share symbols by their
endings, and within a symbol a word has its share of the corpus counts. Latent
states, trained by Baum-Welch over the whole corpus, learn which symbols go
together, such as the words of one language. A text's score is the exact
probability of its sequence, summed over all paths of states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.storage import stored
from eventide.llm.toxicity import held_out
from eventide.sources.tables import read_table

END = ""  # a text's last token; no word is empty
ENDINGS = 2048


def token_lists(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space, with A to Z lower-cased, then the end token; null texts are empty."""
    # The space put behind each text leaves an empty string after its last word: the end token.
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", "")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))


def _words(text: str | None) -> list[str]:
    """The tokens of one text."""
    return token_lists(pa.array([text], pa.string()))[0].as_py()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the column text; partly summed in each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = token_lists(batch.column(0)).flatten().value_counts().flatten()
            yield pa.RecordBatch.from_arrays([words, n], ["word", "n"])

    partial = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class Symbols(dict[str, int]):
    """Frequent words with symbols of their own; other words get that of their ending."""

    def __missing__(self, word: str) -> int:
        return len(self) + crc32(word[-3:].encode()) % ENDINGS


@dataclass
class Vocabulary:
    """Frequent words with their counts; the totals of each symbol; sizes of the whole vocabulary."""

    symbol: Symbols
    counts: np.ndarray
    tokens_of: np.ndarray
    words_of: np.ndarray
    n_tokens: int
    n_words: int


def build_vocabulary(counts: DataFrame, own: int = 1 << 15) -> Vocabulary:
    """Give the ``own`` most frequent words symbols; sum up the rest by ending."""
    top = counts.orderBy(F.col("n").desc(), "word").limit(own).collect()
    symbol = Symbols((r["word"], i) for i, r in enumerate(top))
    total = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    ending = F.crc32(F.encode(F.substring("word", -3, 3), "utf-8")) % ENDINGS
    tokens, words = np.zeros(len(symbol) + ENDINGS), np.zeros(len(symbol) + ENDINGS)
    for r in counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        tokens[len(symbol) + r["e"]], words[len(symbol) + r["e"]] = r["n"], r["v"]
    for r in top:  # a frequent word does not count towards its ending
        e = len(symbol) + crc32(r["word"][-3:].encode()) % ENDINGS
        tokens[e], words[e] = tokens[e] - r["n"], words[e] - 1
        tokens[symbol[r["word"]]], words[symbol[r["word"]]] = r["n"], 1
    return Vocabulary(symbol, np.array([r["n"] for r in top], dtype=float), tokens, words, total["n"], total["v"])


@dataclass
class Model:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scaled forward recursion over whole symbol sequences, all texts side by side."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        flat, first = np.concatenate([texts[i] for i in order]), np.concatenate([[0], np.cumsum(sizes)[:-1]])
        score, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t in range(sizes[0]):
            live = int(np.searchsorted(-sizes, -t, side="left"))
            state = (state[:live] @ self.step if t else state) * self.emit[flat[first[:live] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            score[:live] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = score
        return out

    def expected_counts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over equally long symbol sequences, the columns of ``texts``: expected starts, steps, and states by position."""
        length, n = texts.shape
        emit, ones = self.emit[texts], np.ones((len(self.start), 1))
        ahead, back, steps = np.empty(emit.shape), np.ones(emit.shape[1:]), np.zeros_like(self.step)
        for t in range(length):
            now = (ahead[t - 1] @ self.step if t else self.start) * emit[t]
            scale = 1 / (now @ ones)
            np.multiply(now, scale, out=ahead[t])
            emit[t] *= scale
        for t in range(length - 2, -1, -1):
            following = emit[t + 1] * back
            steps += ahead[t].T @ following
            back = following @ self.step.T
            ahead[t] *= back
        return ahead[0].sum(axis=0), steps * self.step, ahead


def train(sequences: DataFrame, vocabulary: Vocabulary, states: int = 8, rounds: int = 6, window: int = 128) -> Model:
    """Baum-Welch on ``sequences`` (symbols): each round sums expected counts over all partitions.

    For training, texts are cut into windows of at most ``window`` tokens. The
    driver receives one row per symbol.
    """
    spark, n_symbols = sequences.sparkSession, len(vocabulary.tokens_of)
    usual = (vocabulary.tokens_of + 1) / (vocabulary.tokens_of + 1).sum()
    emit = usual[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (n_symbols, states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.05 / (states - 1)) + np.eye(states) * (0.95 - 0.05 / (states - 1)), emit / emit.sum(axis=0))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            now, counts = shared.value, np.zeros((n_symbols + states + 1, states))
            for batch in batches:
                by_size: dict[int, list[np.ndarray]] = {}
                for text in batch["symbols"]:
                    for i in range(0, len(text), window):
                        by_size.setdefault(len(text[i:i + window]), []).append(text[i:i + window])
                for parts in by_size.values():
                    for i in range(0, len(parts), 2048):
                        block = np.stack(parts[i:i + 2048], axis=1)
                        start, steps, where = now.expected_counts(block)
                        counts[n_symbols] += start
                        counts[n_symbols + 1:] += steps
                        for k in range(states):
                            counts[:n_symbols, k] += np.bincount(block.ravel(), where[:, :, k].ravel(), minlength=n_symbols)
            used = np.flatnonzero(counts.sum(axis=1))
            if len(used):
                yield pd.DataFrame({"row": used, "counts": list(counts[used])})

        sums = (sequences.select("symbols").mapInPandas(expect, "row int, counts array<double>").groupBy("row")
                .agg(*[F.sum(F.col("counts")[k]).alias(f"s{k}") for k in range(states)]).toPandas())
        total = np.zeros((n_symbols + states + 1, states))
        total[sums["row"].to_numpy(dtype=int)] = sums.drop(columns="row").to_numpy()
        start, steps, emit = total[n_symbols] + 1, total[n_symbols + 1:] + 0.1, total[:n_symbols] + usual[:, None] * 10
        model = Model(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_documents(docs: DataFrame, training: str = "not held_out", states: int = 8) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, held_out, text); rows that fit ``training`` teach the model.

    Returns doc_id, held_out, the text's tokens and how many of them are known,
    the number of training tokens, the score of each token on its own
    (``base_score``) and the model's ``score``, both log10 probabilities. Null
    texts count as empty: they hold only the end token.
    """
    counts = stored(count_words(docs.where(training)), "word-counts")
    vocabulary = build_vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = shared.value.symbol
        frequent = pa.array(list(symbol), pa.string())  # in the order of their symbols
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                lists = token_lists(part.column("text"))
                words = lists.flatten()
                found = pc.index_in(words, value_set=frequent)
                unusual = pc.is_null(found)
                others = words.filter(unusual).dictionary_encode()
                codes = np.array([symbol[w] for w in others.dictionary.to_pylist()], dtype=np.int32)[others.indices.to_numpy()]
                found = pc.replace_with_mask(found, unusual, pa.array(codes, pa.int32()))
                starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
                before = np.concatenate([[0], np.cumsum(unusual.to_numpy(zero_copy_only=False))])[starts]
                rare = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), others.dictionary_decode()), " ")
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in ("doc_id", "held_out", "row_id")],
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found), rare],
                    ["doc_id", "held_out", "row_id", "symbols", "rare"])

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "held_out", F.monotonically_increasing_id().alias("row_id"),
                       F.col("text").cast("string").alias("text"))
    coded = stored(rows.mapInArrow(encode, "doc_id string, held_out boolean, row_id long, symbols array<int>, rare string")
                   .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "coded-texts")
    model = docs.sparkSession.sparkContext.broadcast(train(coded.where(training), vocabulary, states))

    @F.pandas_udf("log_counts double, log_totals double, likelihood double")
    def sequence(symbols: pd.Series) -> pd.DataFrame:
        known, own = shared.value, len(shared.value.symbol)
        # A frequent word is the only one of its symbol; others share theirs with unseen words.
        log_counts = np.concatenate([np.log10(known.counts + 1), np.zeros(ENDINGS)])
        log_totals = np.concatenate([np.log10(known.counts + 1), np.log10(known.tokens_of[own:] + known.words_of[own:] + 1)])
        texts = list(symbols)
        return pd.DataFrame({"log_counts": [log_counts[t].sum() for t in texts], "log_totals": [log_totals[t].sum() for t in texts],
                             "likelihood": model.value.log10_likelihood(texts) if texts else []}, dtype="float64")

    rare = (coded.where("rare <> ''").select("row_id", F.explode(F.split("rare", " ")).alias("word")).join(counts, "word").groupBy("row_id")
            .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    n_tokens = F.size("symbols").cast("long")
    n_rare = F.when(F.col("rare") == "", 0).otherwise(F.size(F.split("rare", " ")))
    scored = (coded.select("doc_id", "held_out", "row_id", n_tokens.alias("n_tokens"), (n_tokens - n_rare).alias("frequent"),
                           sequence("symbols").alias("s"))
              .join(rare, "row_id", "left").fillna({"known": 0, "log_rare": 0.0}))
    counted = F.col("s.log_counts") + F.col("log_rare")
    each = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))
    return scored.select("doc_id", "held_out", "n_tokens", (F.col("frequent") + F.col("known")).alias("n_known"),
                         F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
                         (counted - F.col("n_tokens") * each).alias("base_score"),
                         (F.col("s.likelihood") + counted - F.col("s.log_totals")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document; a seventh of them, by the id's checksum, is held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_documents(docs.withColumn("held_out", held_out(7, 2)))
