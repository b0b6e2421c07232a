"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of copies the mix should hold of it. Among
all rates that meet the sources' word targets, entropy balancing takes those
closest (in relative entropy) to taking every document once. They have the form
``min(limit, exp(a * size))`` with one number ``a`` per source, found by Newton
iterations on the convex dual whose sums run over the corpus. Rates are then
rounded to whole copies so that the words taken meet the targets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.llm.quality import SPACE
from eventide.llm.storage import stored
from eventide.sources.tables import read_table

SLICES = 1024


def word_count(text: Column) -> Column:
    """Words of a whole text, split at ASCII white space (null: 0)."""
    words = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(words == "", 0).otherwise(F.size(F.split(words, SPACE))).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), limit: int = 3) -> dict[str | None, float]:
    """Share all words among the sources by weight, none above ``limit`` times its own.

    The weights repeat over the sources in code-point order, null last. What a
    source cannot take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    total = sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        rest, shares = total - sum(full.values()), sum(weight[s] for s in free)
        target = {s: rest * weight[s] / shares for s in free}
        over = [s for s in free if target[s] > limit * sizes[s]]
        if not over:
            return full | target
        full |= {s: float(limit * sizes[s]) for s in over}


def _bucket(size: Column) -> Column:
    """Sizes up to 64 words on their own, larger ones in steps of about 1.5 %."""
    return F.when(size <= 64, size).otherwise(F.floor(F.log2(size / F.lit(64.0)) * 45) + 65).cast("int")


def balance(cells: DataFrame, targets: dict[int, float], limit: int = 3, rounds: int = 60) -> dict[int, float]:
    """One tilt per source, by Newton steps on the dual; each step sums over all ``cells``.

    ``cells`` has source_no, x (size relative to its source's mean) and words.
    A step that leaves the bracket around the root is replaced by bisection.
    The driver holds three numbers per source.
    """
    spark = cells.sparkSession
    low, high, tilt = ({s: v for s in targets} for v in (-1e4, 1e4, 0.0))
    for _ in range(rounds):
        now = spark.createDataFrame(list(tilt.items()), "source_no int, tilt double")
        rate = F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(math.log(limit))))
        inside = F.col("tilt") * F.col("x") < math.log(limit)
        sums = (cells.join(F.broadcast(now), "source_no").groupBy("source_no")
                .agg(F.sum(F.col("words") * rate).alias("taken"),
                     F.sum(F.when(inside, F.col("words") * F.col("x") * rate).otherwise(0.0)).alias("slope")))
        moved = False
        for r in sums.collect():
            s, off = r["source_no"], r["taken"] - targets[r["source_no"]]
            if abs(off) <= 1e-7 * max(targets[s], 1.0) or high[s] - low[s] < 1e-9:
                continue
            moved = True
            low[s], high[s] = (low[s], tilt[s]) if off > 0 else (tilt[s], high[s])
            step = tilt[s] - off / r["slope"] if r["slope"] else math.inf
            tilt[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
        if not moved:
            break
    return tilt


def _round_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one source: of each size's documents, ``extra`` get one more than ``copies``.

    Sizes are taken from large to small; each makes up for the words that the
    rounding of larger ones left over or took too much.
    """
    cells = cells.sort_values("bucket", ascending=False)
    owed, copies, extra = 0.0, [], []
    for n, words, rate in zip(cells["n"], cells["words"], cells["rate"]):
        mean = words / n
        whole = int(rate + 1e-9)
        more = min(n, max(0, round((rate - whole) * n + (owed / mean if mean else 0)))) if whole < cells["most"].iloc[0] else 0
        owed += words * rate - mean * (whole * n + more)
        copies.append(whole)
        extra.append(more)
    return cells[["source_no", "bucket"]].assign(copies=np.array(copies, dtype="int32"), extra=np.array(extra, dtype="int64"))


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), limit: int = 3) -> DataFrame:
    """How often to take each document; ``sized`` has source, size and a random but fixed ``lot``.

    Returns one row per source and size bucket: the source's words and target,
    the copies of every document in it, and the lot up to which documents get
    one more. Rows with equal lots share their fate.
    """
    spark = sized.sparkSession
    cells = stored(sized.groupBy("source", _bucket(F.col("size")).alias("bucket"))
                   .agg(F.count("*").alias("n"), F.sum("size").alias("words")), "source-sizes")
    sums = {r["source"]: (r["words"], r["n"]) for r in
            cells.groupBy("source").agg(F.sum("words").alias("words"), F.sum("n").alias("n")).collect()}
    if not sums:
        return spark.createDataFrame([], "source string, bucket int, source_size long, target double, copies int, last_lot long")
    targets = source_targets({s: w for s, (w, _) in sums.items()}, weights, limit)
    known = [(i, s, sums[s][0], sums[s][0] / sums[s][1], float(targets[s])) for i, s in enumerate(sums)]
    sources = spark.createDataFrame(known, "source_no int, _source string, source_size long, mean double, target double")
    cells = stored(cells.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                   .withColumn("x", F.when(F.col("mean") > 0, F.col("words") / F.col("n") / F.col("mean")).otherwise(0.0)), "source-sizes")
    tilts = balance(cells, {i: t for i, _, words, _, t in known if words}, limit)
    tilt = spark.createDataFrame([(i, float(tilts.get(i, 0.0))) for i, *_ in known], "source_no int, tilt double")
    rated = (cells.join(F.broadcast(tilt), "source_no")
             .withColumn("rate", F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(math.log(limit)))))
             .withColumn("most", F.lit(limit)))
    whole = (rated.select("source_no", "bucket", "n", "words", "rate", "most").groupBy("source_no")
             .applyInPandas(_round_cells, "source_no int, bucket int, copies int, extra long"))
    plan = stored(cells.select("source", "source_no", "bucket", "n", "source_size", "target").join(whole, ["source_no", "bucket"]), "mix-plan")
    return stored(_last_lots(sized, plan), "mix-plan")


def _last_lots(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The ``extra``-th smallest lot of each cell, found in slices of the lots' range."""
    partly = plan.where("extra > 0 and extra < n").select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "source_no", "extra")
    lots = (sized.withColumn("bucket", _bucket(F.col("size")))
            .join(partly, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .select("source_no", "bucket", "extra", "lot", F.floor((F.col("lot") / 2.0 ** 64 + 0.5) * SLICES).cast("int").alias("slice")))
    upto = Window.partitionBy("source_no", "bucket").orderBy("slice")
    counted = (lots.groupBy("source_no", "bucket", "extra", "slice").agg(F.count("*").alias("k"))
               .withColumn("upto", F.sum("k").over(upto)).where("upto >= extra and upto - k < extra")
               .select("source_no", "bucket", "slice", (F.col("extra") - F.col("upto") + F.col("k")).alias("nth")))
    within = Window.partitionBy("source_no", "bucket").orderBy("lot")
    last = (lots.join(counted, ["source_no", "bucket", "slice"]).withColumn("i", F.row_number().over(within))
            .where("i = nth").select("source_no", "bucket", F.col("lot").alias("last_lot")))
    every = F.when(F.col("extra") == 0, None).when(F.col("extra") >= F.col("n"), F.lit(2 ** 63 - 1)).otherwise(F.col("last_lot"))
    return (plan.join(last, ["source_no", "bucket"], "left")
            .select("source", "bucket", "source_size", "target", "copies", every.alias("last_lot")))


def mixed(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = (5, 2, 1), limit: int = 3) -> DataFrame:
    """The copies that the mix takes of each document in ``docs`` (doc_id, text, source).

    Returns the kept columns as the struct ``row``, the document's ``size`` in
    words, its source's size and target, and ``copies`` (0 to ``limit``).
    Documents without words are taken once or not at all and add nothing.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    sized = docs.select(row, F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("lot"))
    sized = stored(sized, "document-sizes")
    plan = mix_plan(sized.select("source", "size", "lot"), weights, limit).withColumnsRenamed({"source": "_source", "bucket": "_bucket"})
    copies = F.col("copies") + F.coalesce(F.col("lot") <= F.col("last_lot"), F.lit(False)).cast("int")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (_bucket(F.col("size")) == F.col("_bucket")))
            .select("row", "size", "source_size", "target", copies.alias("copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every stored document."""
    found = mixed(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
