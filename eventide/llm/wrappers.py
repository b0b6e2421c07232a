"""Main text of web pages, by wrappers inferred for each host.

Pages of one site share a template. Each page becomes a stream of element and
text tokens, in which adjacent repeats are folded into repeated groups. The
streams of a host are aligned one after another: elements that only some pages
have become optional, and texts become slots. The result is a regular expression
without alternatives, the host's wrapper. Its slots are marked once as article or
as surroundings, and each page's texts follow the marks of the slots they fill.

A text that nearly all pages of a host hold in the same elements is part of the
template too, whatever its elements are called, and not of any article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.storage import stored
from eventide.llm.urls import host_and_path
from eventide.sources.tables import read_table

TEXT = "#"
TOKENS = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|select|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
ARTICLE = {"article", "main"}
AROUND = set("nav aside footer form menu button dialog".split())
# Names in class, id and role that mark what surrounds an article, alone or joined, such as "social-share".
AROUND_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                   "footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
                   "reply replies respond share sharing sidebar social sponsor sponsored subscribe widget".split())
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
LONGEST_GROUP = 12
# A host with fewer pages shows no fixed texts; one with more may miss a fixed text on a tenth of them.
FEWEST_PAGES = 5
MERGED_AT_ONCE = 64


def _around_words(attributes: str) -> list[str]:
    """The words of those class, id and role names that consist of ``AROUND_WORDS`` only."""
    found: set[str] = set()
    for label in LABEL.finditer(attributes):
        for name in "".join(x or "" for x in label.groups()).lower().split():
            words = {w for w in re.split(r"[\W_\d]+", name) if w}
            if words <= AROUND_WORDS:
                found |= words
    return sorted(found)


def page_tokens(html: str | None) -> tuple[list[str], list[str]]:
    """Element and text tokens of a page, and the text of each text token.

    Elements left open are closed where HTML closes them; inline markup does
    not break a text. An element's class, id and role names belong to its
    token if they mark surroundings.
    """
    tokens: list[str] = []
    texts: list[str] = []
    stack: list[tuple[str, str]] = []
    run: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            tokens.append(TEXT)
            texts.append(text)

    def close() -> None:
        flush()
        tokens.append(f"/{stack.pop()[1]}")

    for found in TOKENS.finditer(html or ""):
        _, slash, name, rest, text = found.groups()
        if text is not None:
            run.append(text)
            continue
        name = (name or "").lower()
        if not name or name in VOID:
            if name in {"br", "hr"}:
                run.append(" ")
            continue
        around = [] if slash or name in {"html", "body"} else _around_words(rest or "")
        if name in INLINE and not around and not (slash and any(n == name for n, _ in stack)):
            continue
        if slash:
            if any(n == name for n, _ in stack):
                while stack[-1][0] != name:
                    close()
                close()
            continue
        flush()
        closed = CLOSES.get(name, set() if name in INLINE else {"p"})
        while stack and stack[-1][0] in closed:
            close()
        stack.append((name, ".".join([name, *around])))
        tokens.append(stack[-1][1])
    flush()
    while stack:
        close()
    return tokens, texts


def text_keys(tokens: list[str], texts: list[str]) -> list[int]:
    """For each text, a number that equal texts in equally named open elements share."""
    opened: list[str] = []
    keys: list[int] = []
    for token in tokens:
        if token == TEXT:
            keys.append(xxhash.xxh64_intdigest("\n".join([*opened, texts[len(keys)]])) - 2 ** 63)
        elif token.startswith("/"):
            opened.pop()
        else:
            opened.append(token)
    return keys


def _whole(tokens: list[str]) -> bool:
    """Whether every element that ``tokens`` open or close is both opened and closed in them."""
    depth = 0
    for token in tokens:
        if token != TEXT:
            depth += -1 if token.startswith("/") else 1
            if depth < 0:
                return False
    return depth == 0


def fold(tokens: list[str]) -> list[tuple[tuple[str, ...], int]]:
    """Split tokens into groups with the number of times each comes in a row.

    A group is a single token or holds whole elements only.
    """
    out: list[tuple[tuple[str, ...], int]] = []
    i = 0
    while i < len(tokens):
        size, times = 1, 1
        if not tokens[i].startswith("/") and tokens[i] != TEXT:
            for n in range(2, min(LONGEST_GROUP, (len(tokens) - i) // 2) + 1):
                if tokens[i + n] == tokens[i] and tokens[i:i + n] == tokens[i + n:i + 2 * n] and _whole(tokens[i:i + n]):
                    size, times = n, 2
                    while tokens[i + times * n:i + (times + 1) * n] == tokens[i:i + n]:
                        times += 1
                    break
            else:
                # A single leaf element is the same group that other pages repeat.
                if tokens[i + 1:i + 3] == [TEXT, f"/{tokens[i]}"]:
                    size = 3
        out.append((tuple(tokens[i:i + size]), times))
        i += size * times
    return out


def _ends(items: list[list]) -> list[int]:
    """For each item that opens an element, the index of the one that closes it; for others, their own."""
    ends, opened = list(range(len(items))), []
    for i, (group, *_) in enumerate(items):
        if len(group) == 1 and group[0] != TEXT:
            if group[0].startswith("/"):
                ends[opened.pop()] = i
            else:
                opened.append(i)
    return ends


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """Merge two wrappers; each item is [tokens, repeated, optional].

    Siblings are aligned with siblings, then the contents of those that match.
    So only whole elements become optional, and every item keeps its ancestors.
    """
    sides = (wrapper, _ends(wrapper)), (other, _ends(other))
    merged: list[list] = []
    todo: list = [((0, len(wrapper)), (0, len(other)))]
    while todo:
        task = todo.pop()
        if isinstance(task, list):
            merged += task
            continue
        starts: list[list[int]] = []
        for (items, ends), (i, stop) in zip(sides, task):
            starts.append([])
            while i < stop:
                starts[-1].append(i)
                i = ends[i] + 1
        a, b = starts
        steps: list = []
        for kind, i, j, k, m in SequenceMatcher(None, [tuple(wrapper[x][0]) for x in a], [tuple(other[y][0]) for y in b], autojunk=False).get_opcodes():
            if kind != "equal":
                for (items, ends), some in zip(sides, (a[i:j], b[k:m])):
                    steps += [[[group, repeated, True] for group, repeated, _ in items[x:ends[x] + 1]] for x in some]
                continue
            for x, y in zip(a[i:j], b[k:m]):
                both = [wrapper[x][0], wrapper[x][1] or other[y][1], wrapper[x][2] or other[y][2]]
                steps.append([both])
                if sides[0][1][x] > x:
                    steps += [((x + 1, sides[0][1][x]), (y + 1, sides[1][1][y])), [[wrapper[sides[0][1][x]][0], *both[1:]]]]
        todo += reversed(steps)
    return merged


def places(groups: Iterable[Sequence[str]], known: dict[tuple[int, str], int]) -> list[int]:
    """The elements open before each group, as numbers; ``known`` numbers each element below its parent."""
    opened, out = [0], []
    for group in groups:
        out.append(opened[-1])
        if len(group) == 1 and group[0] != TEXT:
            if group[0].startswith("/"):
                opened.pop()
            else:
                opened.append(known.setdefault((opened[-1], group[0]), len(known) + 1))
    return out


def slot_marks(wrapper: list[list]) -> list[list[int | None]]:
    """For each item's text slots, None for surroundings; for others, how many elements named as surroundings hold their article.

    An article element wins if the wrapper has one; menus, notices and comments
    in or beside it never count. An element that holds an article may have such
    a name too, as a page's layout or as a list of comments.
    """
    has_article = any(t.split(".")[0] in ARTICLE for item in wrapper for t in item[0])
    stack: list[str] = []
    marks = []
    for item in wrapper:
        own: list[int | None] = []
        for token in item[0]:
            if token == TEXT:
                names = [t.split(".") for t in stack]
                inside = [i for i, n in enumerate(names) if n[0] in ARTICLE]
                last = inside[-1] if inside else -1
                # A header in an article holds its title.
                around = any(n[0] in AROUND or n[0] == "header" and not (inside and inside[0] < i)
                             or i > last and set(n[1:]) - ({"header"} if inside else set()) for i, n in enumerate(names))
                own.append(None if around or has_article and not inside else sum(len(n) > 1 for n in names[:last + 1]))
            elif token.startswith("/"):
                if token[1:] in stack:
                    while stack.pop() != token[1:]:
                        pass
            else:
                stack.append(token)
        marks.append(own)
    return marks


class Reader:
    """Reads the article texts of pages through their host's wrapper and its fixed texts."""

    def __init__(self, wrapper: list[list], fixed: Iterable[int] = ()) -> None:
        self._fixed = frozenset(fixed)
        self._known: dict[tuple[int, str], int] = {}
        groups = [tuple(item[0]) for item in wrapper]
        self._items = list(zip(places(groups, self._known), groups))
        self._marks = slot_marks(wrapper)

    def __call__(self, html: str | None) -> str:
        """The page's article texts, one block per line.

        A group fills the next equal item that lies in the same open elements.
        Of articles, those in the fewest elements named as surroundings count.
        Fixed texts are left out, unless the page's articles hold nothing else.
        """
        tokens, texts = page_tokens(html)
        groups = fold(tokens)
        fixed = [key in self._fixed for key in text_keys(tokens, texts)] if self._fixed else [False] * len(texts)
        blocks: list[tuple[int, str, bool]] = []
        at = item = 0
        for place, (group, times) in zip(places([g for g, _ in groups], self._known), groups):
            while self._items[item] != (place, group):
                item += 1
            slots = self._marks[item]
            for k in range(times * len(slots)):
                if (named := slots[k % len(slots)]) is not None:
                    blocks.append((named, texts[at], fixed[at]))
                at += 1
            item += 1
        blocks = [b for b in blocks if not b[2]] or blocks
        least = min((named for named, *_ in blocks), default=0)
        return "\n".join(text for named, text, _ in blocks if named == least)


def fixed_texts(read: DataFrame) -> DataFrame:
    """Per ``host``, the keys of the texts that at least nine in ten of its pages hold, as ``fixed``.

    ``read`` has a row per page that differs from the host's others (host, texts).
    A page has few texts beside the number of pages, so the list stays short.
    """
    pages = read.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= FEWEST_PAGES)
    held = (read.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count(F.lit(1)).alias("held"))
            .where(F.col("held") >= FEWEST_PAGES))
    return (held.join(pages, "host").where(F.col("held") * 10 >= F.col("pages") * 9)
            .groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("fixed")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper and its fixed texts per ``host``, from all its pages (columns host, html).

    Pages with the same folded stream are aligned once. A host's streams are
    aligned in groups of about ``MERGED_AT_ONCE``, then the groups' wrappers in
    the same way until one is left, so a host with most of the pages is shared
    among as many tasks as it needs.
    """
    @F.pandas_udf("wrapper string, texts array<long>")
    def stream(html: pd.Series) -> pd.DataFrame:
        rows = []
        for page in html:
            tokens, texts = page_tokens(page)
            rows.append((json.dumps([[group, times > 1, False] for group, times in fold(tokens)]), sorted(set(text_keys(tokens, texts)))))
        return pd.DataFrame(rows, columns=["wrapper", "texts"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for text in sorted(rows["wrapper"], key=lambda t: (len(t), t)):
            wrapper = json.loads(text) if wrapper is None else align(wrapper, json.loads(text))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})

    read = stored(pages.select("host", stream("html").alias("page")).select("host", "page.*").distinct(), "page-streams")
    wrappers = read.select("host", "wrapper").distinct()
    groups = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    while groups > 1:
        groups = -(-groups // MERGED_AT_ONCE)
        wrappers = (wrappers.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))
                    .groupBy("host", "part").applyInPandas(merge, "host string, wrapper string"))
    return stored(wrappers.join(fixed_texts(read), "host", "left"), "wrappers")


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html); null and empty pages give an empty text.

    Where nine in ten of a host's pages hold the same text, it counts as template
    even inside an article.
    """
    known = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_and_path(F.col("url"))[0].alias("host"))

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        ready: dict[str, Reader] = {}
        for columns in batches:
            out = []
            for host, html, wrapper, fixed in zip(*columns):
                if host not in ready:
                    if len(ready) >= 1000:
                        ready.clear()
                    ready[host] = Reader(json.loads(wrapper), () if fixed is None else fixed)
                out.append(ready[host](html))
            yield pd.Series(out, dtype="object")

    joined = known.join(infer_wrappers(known), "host")
    return (joined.select("page_id", "url", text_of("host", "html", "wrapper", "fixed").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_texts(read_table(spark, data_dir, "pages"))
