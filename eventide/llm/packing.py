"""Packing documents into training sequences by patterns of lengths.

Only the histogram of lengths decides how sequences are filled. Patterns of two
or three lengths that fill a sequence exactly are enumerated, non-negative least
squares fits how often to repeat each so that together they use up the
histogram, and the rounded rest is packed best-fit, longest first. Documents
then look up their place by their number among the documents of their length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from eventide.llm.storage import stored
from eventide.sources.tables import read_table

KNOWN_WORDS = 400_000
TOGETHER = 64  # texts whose new words are encoded in one go
# Byte-level tokenizers write printable bytes as themselves and the others as the letters from U+0100 on.
UNPRINTED = [*range(33), *range(127, 161), 173]
LETTER_BYTES = {chr(256 + i): byte for i, byte in enumerate(UNPRINTED)}
WORD_END = "</w>"
# Contractions, runs of letters, single digits and runs of marks, in lower-cased text up to U+017F; line breaks part words.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ſ]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa0a-z0-9ªµºß-öø-ſ²³¹¼½¾]+|\n").findall
BEYOND_LATIN = re.compile("[^\0-ſ]").search
PIECES = "piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of whole texts as little-endian 32-bit integers.

    For byte-level tokenizers that lower-case, drop white space and mark the
    ends of words. Their merges come in the order of their ids, so new Latin
    words are encoded by rank, many at once, with a space as the mark of an
    end; words with other letters go through the tokenizer itself. Each word is
    encoded once and then remembered. Of the words seen, the recent ones are kept.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Within words, special tokens are plain text; texts that hold one are left to the tokenizer.
        self._tokenizer.encode_special_tokens = True
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        ranks = {}
        for token, i in json.loads(tokenizer_json)["model"]["vocab"].items():
            letters = token.removesuffix(WORD_END)
            ranks[bytes(LETTER_BYTES.get(c, ord(c)) for c in letters) + b" " * (letters != token)] = i
        self._ranked = tiktoken.Encoding("words", pat_str="[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self._line_break = ranks[b"\n"]
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def __call__(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = list(texts)
        whole = {i: self._with_special(t) for i, t in enumerate(texts) if t and any(s in t for s in self._special)}
        split = [(text or "").encode().lower().split() if i not in whole else [] for i, text in enumerate(texts)]
        words = list(chain.from_iterable(split))
        ids = list(map(self._recent.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        if missing:
            self._learn({words[i] for i in missing})
            for i in missing:
                ids[i] = self._recent[words[i]]
        if len(self._recent) > KNOWN_WORDS:
            self._older, self._recent = self._recent, {}
        ends = list(accumulate(map(len, split), initial=0))
        return [whole.get(i) or b"".join(ids[a:b]) for i, (a, b) in enumerate(pairwise(ends))]

    def _with_special(self, text: str) -> bytes:
        """The ids of a text in which the tokenizer finds special tokens."""
        self._tokenizer.encode_special_tokens = False
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._tokenizer.encode_special_tokens = True
        return np.array(ids, dtype="<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        recent, older = self._recent, self._older
        again = words & older.keys()
        recent.update((word, older[word]) for word in again)
        latin, others = [], []
        for word in words - again:
            (others if not word.isascii() and BEYOND_LATIN(word.decode()) else latin).append(word)
        # The line break after each word stays a token of its own.
        text = (b"\n".join(latin) + b"\n").decode().lower()
        found = self._ranked.encode_to_numpy(" ".join(PARTS(text))).astype("<u4")
        data, start = found.tobytes(), 0
        for word, end in zip(latin, (4 * np.flatnonzero(found == self._line_break)).tolist()):
            recent[word] = data[start:end]
            start = end + 4
        for word, encoded in zip(others, self._tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            recent[word] = np.array(encoded.ids, dtype="<u4").tobytes()


def cut_pieces(docs: DataFrame, keep: list[str], tokenizer_json: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than a sequence.

    Returns per piece the kept columns as the struct ``row``, the piece's
    number, the ids before it, its length and the checksum of its ids.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    end, size = np.array([end_id], dtype="<u4").tobytes(), 4 * max_tokens

    @F.pandas_udf(f"array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = WordIds(tokenizer_json)
        for batch in texts:
            out = []
            for i in range(0, len(batch), TOGETHER):
                for ids in ids_of(batch.iloc[i:i + TOGETHER]):
                    ids += end
                    parts = [ids[i:i + size] for i in range(0, len(ids), size)]
                    out.append([{"piece": k, "start": k * max_tokens, "length": len(p) // 4, "ids_crc32": crc32(p)}
                                for k, p in enumerate(parts)])
            yield pd.Series(out)

    return docs.select(row, pieces(F.col("text").cast("string")).alias("p")).select("row", F.inline("p"))


def _exact_patterns(lengths: np.ndarray, full: int, near: int = 6) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence exactly.

    All pairs, and for each length the triples whose other two parts are most
    alike, so that every length occurs in a few patterns.
    """
    present = np.zeros(full + 1, dtype=bool)
    present[lengths[lengths <= full]] = True
    found = [(a, full - a, 0) for a in lengths if 0 < full - a <= a and present[full - a]]
    for a in lengths:
        middle, taken = (full - a) // 2, 0
        for b in range(middle, 0, -1):
            c = full - a - b
            if present[b] and c <= full and present[c]:
                found.append(tuple(sorted((a, b, c), reverse=True)))
                taken += 1
                if taken == near:
                    break
    return np.array(sorted(set(found)), dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to use up the histogram.

    Projected gradient descent with momentum; each pattern touches three bins at most.
    """
    if not len(patterns):
        return np.zeros(0)
    used = np.minimum(patterns, len(histogram) - 1)
    mask = patterns > 0
    degree = np.bincount(used[mask], minlength=len(histogram)).max()
    x = y = np.zeros(len(patterns))
    for k in range(rounds):
        got = np.bincount(used.ravel(), np.where(mask, y[:, None], 0).ravel(), minlength=len(histogram))
        slope = np.where(mask, (got - histogram)[used], 0).sum(axis=1)
        new = np.maximum(0, y - slope / (3 * degree))
        y = new + k / (k + 3) * (new - x)
        x = new
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences to make, as (lengths in order, how many times).

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the
    length of a sequence. The work depends on that length, not on the counts.
    """
    full, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    patterns = _exact_patterns(np.flatnonzero(left), full)
    repeats = fit_repeats(patterns, left.astype(float))
    for i in np.argsort(-repeats, kind="stable"):
        parts = [int(n) for n in patterns[i] if n]
        need = {n: parts.count(n) for n in parts}
        times = min([int(round(repeats[i])), *(int(left[n]) // k for n, k in need.items())])
        if times > 0:
            plan.append((tuple(parts), times))
            for n, k in need.items():
                left[n] -= k * times
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack counts of lengths, longest first, each into the fullest open sequences it fits.

    Sequences with the same contents are kept as one entry with a count.
    """
    full = len(left) - 1
    open_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    done: list[tuple[tuple[int, ...], int]] = []
    smallest = next((n for n in range(1, full + 1) if left[n]), full)

    def put(parts: tuple[int, ...], times: int, space: int) -> None:
        if space < smallest:
            done.append((parts, times))
        else:
            open_by_space.setdefault(space, []).append((parts, times))

    for n in range(full, 0, -1):
        count = int(left[n])
        spaces = [s for s in open_by_space if s >= n]
        heapq.heapify(spaces)
        while count and spaces:
            space = heapq.heappop(spaces)
            entries = open_by_space.pop(space, [])
            fits = space // n
            while entries and count:
                parts, times = entries.pop()
                if count >= fits * times:
                    put(parts + (n,) * fits, times, space - fits * n)
                    count -= fits * times
                else:
                    whole, rest = divmod(count, fits)
                    if whole:
                        put(parts + (n,) * fits, whole, space - fits * n)
                    if rest:
                        put(parts + (n,) * rest, 1, space - rest * n)
                    if times - whole - bool(rest):
                        entries.append((parts, times - whole - bool(rest)))
                    count = 0
            if entries:
                open_by_space.setdefault(space, []).extend(entries)
        if count:
            fits = full // n
            whole, rest = divmod(count, fits)
            if whole:
                put((n,) * fits, whole, full - fits * n)
            if rest:
                put((n,) * rest, 1, full - rest * n)
    return done + [entry for entries in open_by_space.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset), sorted by length and number."""
    rows, used, sequence = [], {}, 0
    for parts, times in plan:
        offset = 0
        for n in parts:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    return np.array(rows, dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, slices: int = 256) -> DataFrame:
    """Give each piece (columns length, ids_crc32, ...) a ``sequence_id`` and an ``offset``.

    Pieces of one length are numbered within ``slices`` parts, which are then
    put one after another, so a length that most pieces have is spread over
    many tasks. The driver holds one count per length.
    """
    sliced = stored(pieces.withColumn("_slice", F.pmod(F.xxhash64("row", "piece", "ids_crc32"), F.lit(slices)).cast("int")),
                    "token-pieces")
    counts = stored(sliced.groupBy("length", "_slice").agg(F.count("*").alias("n")), "length-counts")
    histogram = np.zeros(max_tokens + 1, dtype=np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    places = _places(plan_sequences(histogram))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_slice").orderBy("row", "piece", "start", "ids_crc32")
    numbered = (sliced.withColumn("_number", F.row_number().over(order) - 1).join(firsts, ["length", "_slice"])
                .withColumn("_number", F.col("_number") + F.col("_first")))
    table = pieces.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # A sequence's slots are few, so (length, first number) is searched as one key.
        found = table.value
        order = np.lexsort((found[:, 1], found[:, 0]))
        found, wide = found[order], np.int64(1) << 48
        at = np.searchsorted(found[:, 0] * wide + found[:, 1], length.to_numpy() * wide + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": found[at, 2] + number.to_numpy() - found[at, 1], "offset": found[at, 3]})

    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, from ``path`` or the word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``max_tokens`` ids.

    Null and empty texts hold only their end id. Repeated rows are packed as
    often as they occur.
    """
    packed = pack_pieces(cut_pieces(docs, ["doc_id"], tokenizer_json, max_tokens), max_tokens)
    return packed.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every stored document in sequences of 2048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
