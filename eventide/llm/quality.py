"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every document gets a vector of transformed text statistics. For each
(language, source) pair the minimum covariance determinant (MCD) method finds
the half of the documents that lie closest together; their mean and covariance
are not moved by junk. A document far from that centre, measured by Mahalanobis
distance, is rejected. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

# Transformed statistics and the least spread each is given. Most clean texts
# hold no symbols and no repeats at all, so their measured spread can be zero.
VECTOR = {
    "word_length": 0.45,
    "symbol_rate": 0.25,
    "upper_share": 0.06,
    "repeat_share": 0.10,
    "dup_line_share": 0.12,
}


def _split_text(text: Column) -> dict[str, Column]:
    """The words of a whole text and its lines that hold a word (null: none)."""
    words = F.btrim(text, F.lit(BLANKS))
    return {
        "words": F.when(words != "", F.split(words, SPACE)).otherwise(F.array().cast("array<string>")),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_upper": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long"),
    }


def _counts() -> dict[str, Column]:
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }


def _packed_windows(words: Column, low: Column) -> Column:
    """Sorted longs: the high bits hash a three-word window, the low bits are its start."""
    single = F.transform(words, lambda w: F.xxhash64(w))
    after = lambda k: F.slice(single, k + 1, F.size(words) - 2)
    windows = F.zip_with(F.zip_with(after(0), after(1), lambda a, b: F.xxhash64(a, b)), after(2),
                         lambda a, b: F.xxhash64(a, b))
    placed = F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i))
    return F.when(F.size(words) >= 3, F.sort_array(placed)).otherwise(F.array().cast("array<bigint>"))


def _repeated_starts(words: Column, packed: Column, low: Column) -> Column:
    """Start positions, in order, of the windows that occur more than once.

    Equal windows are neighbours in ``packed``. Where the hashes agree, the
    words themselves are compared.
    """
    at = lambda x: x.bitwiseAND(low).cast("int")

    def repeats(x: Column, i: Column) -> Column:
        following = F.get(packed, i + 1)
        equal = [F.get(words, at(x) + k) == F.get(words, at(following) + k) for k in range(3)]
        return F.coalesce(x.bitwiseOR(low) == following.bitwiseOR(low), F.lit(False)) & reduce(Column.__and__, equal)

    pairs = F.transform(packed, lambda x, i: F.when(repeats(x, i), F.array(at(x), at(F.get(packed, i + 1)))))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document: its kept columns as the struct ``row``, and its statistics.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text. Each window's hash is packed with its position
    into one long, so that one sort of longs brings equal windows together.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(row, F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
                        *[c.alias(name) for name, c in _split_text(text).items()])
    bits = F.ceil(F.log2(F.greatest(F.size("words"), F.lit(2)).cast("double")))
    packed = (split.select("*", *[c.alias(name) for name, c in _counts().items()],
                           (F.pow(F.lit(2.0), bits).cast("long") - 1).alias("low"))
              .withColumn("packed", _packed_windows(F.col("words"), F.col("low"))))
    starts = packed.withColumn("starts", _repeated_starts(F.col("words"), F.col("packed"), F.col("low")))
    covered = F.aggregate(
        F.transform("starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1), p + 3) - p)),
        F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", covered.cast("long")).drop("words", "lines", "packed", "starts", "low")


def _vector() -> dict[str, Column]:
    """The transformed statistics; short texts are drawn towards common values."""
    n = F.col("n_words").cast("double")
    return {
        "word_length": (F.col("word_chars") + 250) / (n + 50),
        "symbol_rate": F.log1p(10 * F.col("n_symbols") / (n + 20)),
        "upper_share": F.col("n_upper") / (F.col("word_chars") + 100),
        "repeat_share": F.col("n_repeat_words") / (n + 20),
        "dup_line_share": F.col("n_dup_lines") / (F.col("n_lines") + 5),
    }


def _chi_square(p: float, df: int) -> float:
    """Quantile of the chi-square distribution (Wilson-Hilferty)."""
    c = 2 / (9 * df)
    return df * (1 - c + NormalDist().inv_cdf(p) * c ** 0.5) ** 3


def _cholesky(names: list[str]) -> dict[str, Column]:
    """Lower triangle of the covariance's square root, column by column."""
    made: dict[str, Column] = {}
    for j, b in enumerate(names):
        for i, a in list(enumerate(names))[j:]:
            rest = F.col(f"c_{b}_{a}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            made[f"l_{i}_{j}"] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
    return made


def _distance(df: DataFrame, names: list[str]) -> DataFrame:
    """Squared Mahalanobis distance, by forward substitution with the triangle."""
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{name}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        df = df.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return df.withColumn("distance", reduce(Column.__add__, [F.col(f"z_{i}") ** 2 for i in range(len(names))]))


def outlier_estimates(vectors: DataFrame, steps: int = 4, half: float = 0.5) -> DataFrame:
    """MCD centre and covariance of each ``pool`` of statistic vectors.

    Two robust starts (sum and maximum of the coordinates' distances from
    their medians) are refined by concentration steps: keep the closest half,
    estimate again. The start that ends with the smaller determinant wins. The
    covariance is rescaled so that the median distance is that of a normal
    distribution, then given the least spreads of ``VECTOR``.
    """
    names = list(VECTOR)
    middle = vectors.groupBy("pool").agg(
        *[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{n}") for n in names])
    centred = vectors.join(middle, "pool")
    off = [F.abs(F.col(n) - F.col(f"q_{n}")[1])
           / F.greatest((F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / 1.349, F.lit(least)) for n, least in VECTOR.items()]
    starts = F.array(F.struct(F.lit(0).alias("start"), reduce(Column.__add__, [x ** 2 for x in off]).alias("distance")),
                     F.struct(F.lit(1).alias("start"), F.greatest(*off).alias("distance")))
    measured = centred.select("pool", *names, F.inline(starts))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    estimate = None
    for step in range(steps):
        if step:
            measured = _distance(vectors.join(estimate, "pool"), names)
        limits = measured.groupBy("pool", "start").agg(F.percentile_approx("distance", half, 1000).alias("limit"))
        near = measured.select("pool", "start", "distance", *names).join(limits, ["pool", "start"]).where("distance <= limit")
        estimate = near.groupBy("pool", "start").agg(
            F.max("limit").alias("limit"),
            *[F.avg(n).alias(f"m_{n}") for n in names],
            *[(F.covar_pop(a, b) + F.lit(VECTOR[a] ** 2 / 16 if a == b else 0.0)).alias(f"c_{a}_{b}") for a, b in pairs])
        for name, column in _cholesky(names).items():
            estimate = estimate.withColumn(name, column)
        estimate = stored(estimate, "mcd-estimate")
    spread = reduce(Column.__add__, [F.log(F.col(f"l_{i}_{i}")) for i in range(len(names))])
    best = estimate.groupBy("pool").agg(F.min_by("start", spread).alias("start"))
    estimate = estimate.join(best, ["pool", "start"])
    scale = (_distance(vectors.join(estimate, "pool"), names).groupBy("pool")
             .agg((F.percentile_approx("distance", 0.5, 1000) / _chi_square(0.5, len(names))).alias("scale")))
    estimate = estimate.join(scale, "pool")
    for a, b in pairs:
        grown = F.col(f"c_{a}_{b}") * F.greatest("scale", F.lit(1.0))
        estimate = estimate.withColumn(f"c_{a}_{b}", grown + F.lit(VECTOR[a] ** 2) if a == b else grown)
    for name, column in _cholesky(names).items():
        estimate = estimate.withColumn(name, column)
    return stored(estimate.select("pool", *[f"m_{n}" for n in names], *_cholesky(names)), "mcd-estimate")


def quality_verdicts(docs: DataFrame, keep: list[str], min_words: int = 50, max_repeat_percent: int = 50,
                     min_rows: int = 100, cut: float = 0.99999) -> DataFrame:
    """Judge every document of ``docs`` (columns text, lang, source).

    Returns the kept columns as the struct ``row``, the counts, ``base_failed``
    (too short, or mostly repeated windows) and ``kept``. Sources with fewer
    than ``min_rows`` documents of a language are judged together; where even
    those are fewer, by an estimate over the documents of all languages. An
    estimate needs five documents for each statistic; a whole input with fewer
    has no outliers. Null and empty texts fail the limits. Repeated rows get
    the same verdict.
    """
    base = ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    stats = stored(with_statistics(docs, keep).withColumn("base_failed", base), "text-statistics")
    vectors = stats.select("lang", "source", "base_failed", *[c.alias(n) for n, c in _vector().items()])
    sizes = stored(stats.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n")), "source-sizes")
    own = F.to_json(F.struct("lang", "source"))
    pools = (sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                          F.when(F.col("n") >= min_rows, own).otherwise(F.to_json(F.struct("lang"))).alias("pool"), "n"))
    totals = pools.groupBy("pool").agg(F.sum("n").alias("total"))
    every = F.lit("every language")
    pools = stored(pools.join(totals, "pool").select("_lang", "_source", F.when(F.col("total") >= min_rows, F.col("pool")).otherwise(every).alias("pool")), "source-pools")
    members = pools.where(F.col("pool") != every)
    enough = (sizes.agg(F.sum("n")).first()[0] or 0) >= 5 * len(VECTOR)
    if enough and not pools.where(F.col("pool") == every).isEmpty():
        members = members.unionByName(pools.withColumn("pool", every))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    estimates = outlier_estimates(vectors.where("not base_failed").join(members, same).drop("_lang", "_source", "lang", "source"))
    names = list(VECTOR)
    judged = stats.join(pools, same, "left").drop("_lang", "_source").join(estimates, "pool", "left")
    for name, column in _vector().items():
        judged = judged.withColumn(name, column)
    outlier = F.coalesce(F.col("distance") > _chi_square(cut, len(names)), F.lit(False))
    return _distance(judged, names).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~outlier).alias("kept"), "distance", *names)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every stored document."""
    judged = quality_verdicts(read_table(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
