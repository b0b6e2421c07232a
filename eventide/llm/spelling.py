"""Groups of words that differ by one letter, found by pairs of trie nodes.

One trie holds the words, another holds them reversed. The node of a word's
beginning up to some place and the node of its end after that place stand for
the rest of the word. Each word is listed under such a pair of numbers for every
place, once with the letter there skipped and once with nothing skipped. Two
words with the same skipped pair differ by a replaced letter; a skipped pair that
equals another word's whole pair tells of an inserted one. No other words meet,
so nothing needs to be compared, and only as many words meet at a pair as there
are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventide.llm.storage import stored
from eventide.llm.tallies import partial_counts


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """The words of all whole texts of ``docs`` (column text), with their count ``n``.

    Words are unbroken runs of A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased. Words with fewer letters or occurrences are left out, as are null texts.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One text at a time is made a string; on bytes, lower() changes nothing but A to Z.
        found = (Counter(run.findall(t.as_buffer().to_pybytes().lower().decode())) for batch in batches for t in batch.column(0))
        for counts in partial_counts(found, ["word"], most=100_000):
            yield pa.RecordBatch.from_pandas(counts, pa.schema([("word", pa.string()), ("n", pa.int64())]), preserve_index=False)

    texts = docs.where("text is not null").select(F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def number_nodes(words: DataFrame, name: str) -> DataFrame:
    """Number the nodes of the trie of ``words`` (distinct, not null, column word).

    Adds ``nodes``: the number of the node of each beginning of the word, from
    the empty one to the whole word. Each range of the sorted words numbers the
    nodes that it meets first; those that it shares with the last word of the
    range before it get that word's numbers. Only the first and last word of each
    range come to the driver. Whole words' numbers rise in the order of the words.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, nodes, start = TaskContext.get().partitionId(), "", [0], 0
        for batch in batches:
            every = []
            for word in batch["word"]:
                same = len(commonprefix([before, word]))
                nodes = nodes[:same + 1] + list(range(start + same + 1, start + len(word) + 1))
                before, start = word, start + len(word) + 1
                every.append(nodes)
            yield batch.assign(part=part, nodes=pd.Series(every, index=batch.index, dtype=object))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    walked = stored(words.repartitionByRange("word").sortWithinPartitions("word")
                    .mapInPandas(walk, f"{fields}, part int, nodes array<long>"), name)
    ends = walked.groupBy("part").agg(F.min("word").alias("first"), F.max(F.struct("word", "nodes")).alias("last")).orderBy("part").collect()
    before, numbers, start, shifts = "", [], 0, []
    for part, first, (last, nodes) in ends:
        shared = numbers[:len(commonprefix([before, first])) + 1]
        shifts.append((part, start, shared))
        before, numbers = last, [shared[x] if x < len(shared) else x + start for x in nodes]
        start += nodes[-1] + 1
    shift = walked.sparkSession.createDataFrame(shifts, "part int, start long, shared array<long>")
    number = F.transform("nodes", lambda x: F.when(x < F.size("shared"), F.get("shared", x.cast("int"))).otherwise(x + F.col("start")))
    return walked.join(F.broadcast(shift), "part").withColumn("nodes", number).drop("part", "start", "shared")


def _neighbours(words: DataFrame) -> DataFrame:
    """For every word with a near word: how many there are, and the most frequent (``less`` is minus its count)."""
    i, last = F.col("i"), F.size("letters")
    places = (words.withColumn("letters", F.split("word", ""))
              .select("id", "n", "heads", "tails", "letters", F.explode(F.sequence(F.lit(0), last)).alias("i")))
    # Of equal letters in a row, only the first counts as inserted: leaving out any of them gives the same word.
    starts = (i == 0) | (F.get("letters", i) != F.get("letters", i - 1))
    head = F.get("heads", i)
    pairs = places.select("id", "n", F.inline(F.array(
        F.struct(head.alias("head"), F.get("tails", i).alias("tail"), F.lit(True).alias("whole"), F.lit(False).alias("starts")),
        F.struct(head.alias("head"), F.get("tails", i + 1).alias("tail"), F.lit(False).alias("whole"), F.coalesce(starts, F.lit(False)).alias("starts")))))
    met = (pairs.where("tail is not null").groupBy("head", "tail")
           .agg(F.collect_list(F.struct("id", "n", "whole", "starts")).alias("met")).where("size(met) > 1"))

    def near(m, o):
        return (m["id"] != o["id"]) & ((~m["whole"] & ~o["whole"]) | (m["whole"] & o["starts"]) | (o["whole"] & m["starts"]))

    found = met.select(F.explode(F.transform("met", lambda m: F.struct(
        m["id"].alias("id"),
        F.transform(F.filter("met", lambda o: near(m, o)), lambda o: F.struct((-o["n"]).alias("less"), o["id"].alias("form_id"))).alias("near")))).alias("m"))
    return (found.select("m.id", F.size("m.near").alias("n_near"), F.array_min("m.near").alias("best")).where("n_near > 0")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``form_id`` from each ``id`` to the last; each round doubles the steps taken."""
    while True:
        on = links.select(F.col("id").alias("form_id"), F.col("form_id").alias("next"))
        if links.join(on, "form_id", "left_semi").isEmpty():
            return links.withColumnRenamed("form_id", "root_id")
        links = stored(links.join(on, "form_id", "left").select("id", F.coalesce("next", "form_id").alias("form_id")), "word-roots")


def variant_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """Link each word of ``words`` (distinct words, count ``n``) to the usual form of its spelling.

    Words are near if one inserted, deleted or replaced letter makes one the
    other. A word's ``form`` is its most frequent near word (of equally frequent
    ones the first in the alphabet), if that is ``times`` (2 or more) as frequent as the
    word or more. Following forms leads to the ``root``. Returns word, form, root,
    n, ``n_near`` (how many words are near) and ``form_n``. Null words are left out.
    """
    forward = number_nodes(words.where("word is not null").select("word", "n"), "word-beginnings")
    forward = forward.select("word", "n", F.col("nodes").alias("heads"), F.element_at("nodes", -1).alias("id"))
    backward = number_nodes(forward.select(F.reverse("word").alias("word"), "id"), "word-endings")
    both = stored(forward.join(backward.select("id", F.reverse("nodes").alias("tails")), "id"), "word-nodes")
    chosen = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    linked = stored(both.select("id", "word", "n").join(_neighbours(both), "id", "left")
                    .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            chosen["form_id"].alias("form_id"), (-chosen["less"]).alias("form_n")), "near-words")
    links = linked.where("form_id is not null").select("id", "form_id")
    names = linked.select(F.col("id").alias("at"), F.col("word").alias("name"))
    forms = (links.join(_roots(links), "id").join(names.withColumnsRenamed({"at": "form_id", "name": "form"}), "form_id")
             .join(names.withColumnsRenamed({"at": "root_id", "name": "root"}), "root_id").select("id", "form", "root"))
    return linked.join(forms, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
