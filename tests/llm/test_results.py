"""Whole results of corpus operators against brute force. URLs, pages and texts are made up."""

import base64
import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.llm import mixing, urls, warc


def test_trees_judge_urls_that_no_rule_fits(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeioulnrst", k=6))
    plain = lambda host: f"http://{host}.site.com/{word()}/{word()}"
    noisy = lambda host: f"http://{host}.site.com/{rng.randrange(10 ** 12)}?a={rng.randrange(10 ** 6)}&b=1&c=2"
    rows = [plain("a") for _ in range(200)] + [noisy("b") for _ in range(200)] + [plain("c") for _ in range(50)] + [noisy("c") for _ in range(50)]
    odd = [None, "", "no scheme", "http://", "HTTP://A.SITE.COM/X#y", "http://a.site.com/" + "x" * 100_000]
    pages = spark.createDataFrame(list(enumerate(rows + odd)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in urls.judge_urls(pages, {"a.site.com/": "allow", "b.site.com/": "block"}).collect()}
    assert len(found) == len(rows + odd)
    assert [found[i].verdict for i in range(500)] == ["allow"] * 200 + ["block"] * 200 + ["allow"] * 50 + ["block"] * 50
    assert [found[i].rule for i in (0, 200, 400)] == ["a.site.com/", "b.site.com/", None]
    assert [(found[i].host, found[i].path[:2]) for i in range(500, 506)] == [("", "")] * 4 + [("a.site.com", "/X"), ("a.site.com", "/x")]


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 1500, "b": 900, None: 600}
    rows = [(s, " ".join(["w"] * rng.randint(0, 120))) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)] + [(-1, None, "a")], "doc_id long, text string, source string")
    taken = lambda: {r.doc_id: r for r in mixing.mixed(docs, ["doc_id", "source"]).select("row.*", "size", "target", "copies").collect()}
    found = taken()
    assert found == taken() and len(found) == len(rows) + 1
    words, targets = Counter(), defaultdict(set)
    for r in found.values():
        assert 0 <= r.copies <= 3 and r.size == (0 if r.doc_id < 0 else len(rows[r.doc_id][1].split()))
        words[r.source] += r.size * r.copies
        targets[r.source].add(r.target)
    assert all(len(t) == 1 and abs(words[s] - min(t)) <= 0.01 * min(t) for s, t in targets.items())


def test_archived_pages_against_brute_force(spark, scratch):
    bodies = ["<p>é</p>", None, "", "<p>é</p>", "x" * 300_000, "<p>one</p>\r\n\r\nWARC/1.0\r\n", "<p>é</p>", "\0"]
    pages = spark.createDataFrame([(10 * i, None if i % 2 else f"http://a.org/{i}", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    payloads = [(b or "").encode() for b in bodies]
    last = {p: 10 * i for i, p in enumerate(payloads)}
    found = warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == [
        (10 * i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == 10 * i else ("revisit", last[p])))
        for i, p in enumerate(payloads)]
