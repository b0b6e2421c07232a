"""URL filters: rules first, then boosted trees on how a URL looks.

URLs that a rule decides are the labelled examples. Gradient-boosted trees
learn from them which lengths, digits, parameters and host suffixes go with
blocked URLs, and judge the URLs that no rule fits.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import read_table

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
FEATURES = ["url_length", "host_length", "path_length", "depth", "dots", "hyphens", "digit_ratio", "entropy",
            "parameters", "suffix_rate"]
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z lower-cased, and the path; both empty for null and for URLs without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, PARTS, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this host or a parent of it, and whose path starts this path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url.cast("string"), F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    count = lambda text, letters: F.char_length(text) - F.char_length(F.translate(text, letters, ""))
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    entropy = F.aggregate(letters, F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))
    return {
        "url_length": F.char_length(url), "host_length": F.char_length(host), "path_length": F.char_length(path),
        "depth": count(path, "/"), "dots": count(host, "."), "hyphens": count(host, "-"),
        "digit_ratio": count(url, "0123456789") / size, "entropy": entropy,
        "parameters": F.size(F.split(F.regexp_extract(url, r"(?s)\?([^#]+)", 1), "&")) - (~url.rlike(r"\?[^#]")).cast("int"),
    }


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, max_examples: int = 20_000,
               trees: int = 12, depth: int = 4) -> DataFrame:
    """Allow or block each url of ``pages`` (page_id, url).

    Returns page_id, host, path, the rule (or null) and the verdict. The trees
    are fitted on at most ``max_examples`` URLs that a rule decides, those with
    the lowest hash; the block rate of each host suffix is taken over all of
    them. Where the rules decide only one way, or nothing, the other URLs get
    that verdict, or are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = reduce(lambda a, r: F.when(F.col("rule") == r, float(rules[r] == "block")).otherwise(a), rules, F.lit(None).cast("double"))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    suffix = F.substring_index("host", ".", -2)
    judged = stored(parts.select("page_id", "url", "host", "path", "rule", blocked.alias("blocked"), suffix.alias("suffix"),
                                 *[c.cast("double").alias(n) for n, c in features.items()]), "url-features")
    seen = judged.where("blocked is not null")
    total = seen.agg(F.count("*").alias("n"), F.avg("blocked").alias("rate")).first()
    rate = total["rate"] or 0.0
    # Rates of rare suffixes are drawn towards the overall rate.
    rates = seen.groupBy("suffix").agg(((F.sum("blocked") + 20 * rate) / (F.count("*") + 20)).alias("suffix_rate"))
    judged = judged.join(rates, "suffix", "left").fillna({"suffix_rate": rate})
    if 0 < rate < 1:
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged)
        examples = stored(assembled.where("blocked is not null").select("blocked", "features", F.xxhash64("url", "page_id").alias("order"))
                          .orderBy("order").limit(max_examples).select("blocked", "features").repartition(4), "url-examples")
        model = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=trees, maxDepth=depth, seed=7).fit(examples)
        judged = model.transform(assembled)
    else:
        judged = judged.withColumn("prediction", F.lit(rate))
    decided = F.when(F.coalesce("blocked", "prediction") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", decided.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every stored page's url."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]))
