"""Order-dependent computations that stay parallel under skew.

A row's position in an order, the largest value before it, or which run of
rows it belongs to all depend on every earlier row. A plain ``Window`` with
``partitionBy(key)`` puts all rows of a key in one task, so a key holding a
third of the data would run in one task. Here the order is cut into ranges
("buckets") of a non-decreasing numeric column. Each (key, bucket) is
processed on its own, and a small table with one row per (key, bucket)
carries what earlier buckets contribute: their row counts or maxima. The big
side is shuffled once; only the small table is ranked as a whole.

The per-bucket tables have one row per bucket (or per key and bucket), so
their size is set by the bucket count, not by the data; the keyless ones
are broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.session import shared_dir

BUCKET = "_bucket"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_column(df: DataFrame, bucket_on, buckets: int | None = None,
                  min_width: int = 1) -> Column:
    """Bucket number of each row: equal-width ranges of ``bucket_on``.

    The range that holds all but the lowest and highest hundredth of the rows
    is read once (two numbers come back to the driver) and cut into
    ``buckets`` pieces, each at least ``min_width`` wide. Rows outside it go to
    one more bucket on either side, so far-off values do not widen the others. By default there are as many buckets as shuffle partitions, and at
    least four per core, so bucket size follows the partition size the
    session is tuned for.
    """
    col = _as_col(bucket_on)
    row = df.agg(F.percentile_approx(col, 0.01, 1000).alias("lo"), F.percentile_approx(col, 0.99, 1000).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return F.lit(0).cast("long")
    if buckets is None:
        spark = df.sparkSession
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(partitions, 4 * spark.sparkContext.defaultParallelism)
    width = max(int(min_width), int(math.ceil((hi - lo + 1) / max(1, buckets))), 1)
    inside = F.floor((col - F.lit(lo)) / F.lit(width)).cast("long")
    return F.greatest(F.lit(-1), F.least(inside, F.lit(buckets)))


def _join_small(big: DataFrame, small: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    """Join a per-(key, bucket) table back to its rows, keys compared null-safely."""
    renamed = small
    for k in keys + [BUCKET]:
        renamed = renamed.withColumnRenamed(k, f"_s{k}")
    cond = [big[k].eqNullSafe(renamed[f"_s{k}"]) for k in keys] + [
        big[BUCKET] == renamed[f"_s{BUCKET}"]]
    if broadcast:
        renamed = F.broadcast(renamed)
    joined = big.join(renamed, cond, "inner")
    return joined.drop(*[f"_s{k}" for k in keys + [BUCKET]])


def ordinal(df: DataFrame, order_by: list, bucket_on, by: list[str] | None = None,
            name: str = "ordinal", total: str | None = None,
            buckets: int | None = None, materialize: bool = False) -> DataFrame:
    """Add the 1-based position of each row within ``by`` in ``order_by`` order.

    ``bucket_on`` is a numeric column that never decreases along
    ``order_by`` (for example its first column). ``order_by`` should be
    unique within ``by`` for a deterministic result. ``total``, if given,
    names a column with the group's row count. ``materialize`` writes a
    derived input once to the checkpoint folder, since the ranking reads it
    three times (its range, the ranks, the counts); leave it off for inputs
    that are plain table scans.
    """
    by = list(by or [])
    if materialize:
        df = df.checkpoint(eager=True)
    order = [_as_col(c) for c in order_by]
    b = bucket_column(df, bucket_on, buckets)
    with_b = df.withColumn(BUCKET, b)
    local = with_b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*by, BUCKET).orderBy(*order)))
    counts = with_b.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    cols = [*by, BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")]
    if total:
        cols.append(F.sum("_n").over(Window.partitionBy(*by)).alias(total))
    offsets = counts.select(*cols)
    out = _join_small(local, offsets, by, broadcast=not by)
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_offset", "_local", BUCKET)


def max_before(df: DataFrame, order_by: list, bucket_on, value, name: str,
               buckets: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Add the largest ``value`` over all rows of ``by`` strictly earlier in ``order_by``.

    Null for the first row. This is the running maximum a per-record
    watermark is built from.
    """
    by = list(by or [])
    order = [_as_col(c) for c in order_by]
    val = _as_col(value)
    b = bucket_column(df, bucket_on, buckets)
    with_b = df.withColumn(BUCKET, b).withColumn("__mb_v", val)
    inside = Window.partitionBy(*by, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_b.withColumn("__mb_inner", F.max("__mb_v").over(inside))
    maxima = with_b.groupBy(*by, BUCKET).agg(F.max("__mb_v").alias("__mb_bmax"))
    earlier = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(*by, BUCKET, F.max("__mb_bmax").over(earlier).alias("__mb_prior"))
    out = _join_small(local, prior, by, broadcast=not by)
    best = F.greatest(F.col("__mb_inner"), F.col("__mb_prior"))
    return out.withColumn(name, best).drop("__mb_inner", "__mb_prior", "__mb_v", BUCKET)


def gap_runs(df: DataFrame, by: list[str], time_col: str, gap: int,
             name: str = "run_no", buckets: int | None = None,
             end_col: str | None = None) -> DataFrame:
    """Number the runs of each key: a run ends where the time gap exceeds ``gap``.

    Rows of a key are sorted by ``time_col`` (an integral time); a row starts
    a new run when it begins more than ``gap`` after the furthest point
    reached by the key's earlier rows, so rows exactly ``gap`` apart share a
    run. A row covers ``[time_col, end_col]`` when ``end_col`` is given (for
    merging spans such as open sessions), else just its time. Runs are
    numbered from 1 per key. Buckets are ranges of ``time_col``; a run may
    span several of them.
    """
    t = F.col(time_col)
    end = F.col(end_col) if end_col else t
    b = bucket_column(df, t, buckets, min_width=gap + 1)
    with_b = df.withColumn(BUCKET, b).withColumn("__gr_end", end)
    kw = Window.partitionBy(*by).orderBy(BUCKET)
    earlier_buckets = kw.rowsBetween(Window.unboundedPreceding, -1)
    # How far each key's rows in earlier buckets reach.
    ends = with_b.groupBy(*by, BUCKET).agg(F.max("__gr_end").alias("_bhi"))
    prior = ends.select(*by, BUCKET, F.max("_bhi").over(earlier_buckets).alias("_prior"))
    rows = _join_small(with_b, prior, by, broadcast=False)
    w = Window.partitionBy(*by, BUCKET).orderBy(t)
    inside = F.max("__gr_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    reach = F.greatest(inside, F.col("_prior"))
    marked = rows.withColumn("_start", F.when(reach.isNull() | (t - reach > gap), 1).otherwise(0))
    # A range frame gives rows with equal times the same run number whatever
    # order the sort leaves them in.
    local = marked.withColumn(
        "_inner", F.sum("_start").over(w.rangeBetween(Window.unboundedPreceding, 0)))
    starts = marked.groupBy(*by, BUCKET).agg(F.sum("_start").alias("_ns"))
    offsets = starts.select(*by, BUCKET, F.coalesce(F.sum("_ns").over(earlier_buckets),
                                                    F.lit(0)).alias("_offset"))
    out = _join_small(local, offsets, by, broadcast=False)
    run = F.col("_offset") + F.col("_inner")
    return out.withColumn(name, run.cast("long")).drop(
        "_offset", "_inner", "_start", "_prior", "__gr_end", BUCKET)


def merge_spans(spans: DataFrame, by: list[str], first: str, last: str, gap: int, sums: list[str]) -> DataFrame:
    """Join each key's spans ``[first, last]`` that are at most ``gap`` apart, adding up the columns ``sums``.

    Spans that start within the same ``gap`` long slot belong together in any
    case, so they are added up before anything is shuffled. Only one row per key
    and slot is then put in order and written once to the checkpoint folder.
    """
    ends = [F.min(first).alias(first), F.max(last).alias(last), *[F.sum(c).alias(c) for c in sums]]
    shared_dir(spans.sparkSession)
    slot = F.floor(F.col(first) / max(gap, 1)).alias("_slot")
    slots = spans.groupBy(*by, slot).agg(*ends).drop("_slot").checkpoint(eager=True)
    return gap_runs(slots, by, first, gap, name="_run", end_col=last).groupBy(*by, "_run").agg(*ends).drop("_run")
