"""Main texts of made-up pages that share a host."""

import json

from eventide.llm.wrappers import Reader, extract_texts, fold, page_tokens


def _texts(spark, *pages):
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_elements_of_some_pages_do_not_take_the_texts_of_others(spark):
    assert _texts(
        spark,
        "<article><aside><p>see also</p></aside><p>first</p></article>",
        "<article><p>second</p></article>",
        "<article><div class=notice><p>closed today</p></div><p>third</p><p>more</p></article>",
        "<article><div><p>fourth</p></div></article>",
    ) == ["first", "second", "third\nmore", "fourth"]


def test_names_of_layouts_do_not_hide_the_article(spark):
    comments = "<div class=comments><article class=comment><p>me too</p></article></div>"
    assert _texts(
        spark,
        f"<body class='has-sidebar'><article><h1 class='article-header'>one</h1><p>text</p></article>{comments}</body>",
        f"<body class=sidebar><div class='content with-comments'><article><p>two</p>{comments}</article></div></body>",
        f"<div id=widget><article><div class=header><h1>three</h1></div><p class=share>share</p></article>{comments}</div>",
        "<article><p>four</p><div class='social-share'><p>share</p></div></article>",
    ) == ["one\ntext", "two", "three", "four"]


def _alone(html):
    """The text of a page read through a wrapper made from that page only."""
    return Reader(json.loads(json.dumps([[group, times > 1, False] for group, times in fold(page_tokens(html)[0])])))(html)


def test_texts_that_the_pages_of_a_host_share_are_template(spark):
    # Made-up pages whose elements have no telling names.
    topics = ["rice", "salt", "corn", "figs", "dill", "kale"]
    pages = [f"<div><div>Start</div><div>Shop</div></div><div><h1>On {t}</h1><p>Call our hotline now</p><p>All about {t}.</p>"
             + "<p>It keeps well.</p>" * (i % 2) + f"<p>{'Shop' if i == 3 else 'Buy it fresh.' * (i % 3)}</p></div><p>All rights reserved</p>"
             for i, t in enumerate(topics)]
    wanted = ["\n".join([f"On {t}", f"All about {t}.", *["It keeps well."] * (i % 2),
                         *(["Shop"] if i == 3 else ["Buy it fresh." * (i % 3)] if i % 3 else [])]) for i, t in enumerate(topics)]
    assert _texts(spark, *pages) == wanted
    assert all("hotline" in _alone(page) and "rights" in _alone(page) for page in pages)


def test_copies_of_a_page_do_not_turn_its_article_into_template(spark):
    page = "<article><h1>One</h1><p>Same text.</p></article>"
    assert _texts(spark, *[page] * 8, "<article><h1>Two</h1></article>") == ["One\nSame text."] * 8 + ["Two"]
    # Only the menu differs, so all of the articles is shared and stays.
    assert _texts(spark, *[f"<nav>{i}</nav>{page}" for i in range(6)]) == ["One\nSame text."] * 6


def test_many_layouts_of_one_host_are_merged_in_steps(spark):
    pages = ["<article>" + "".join(f"<{'h2' if i >> k & 1 else 'p'}>{i} {k}</{'h2' if i >> k & 1 else 'p'}>" for k in range(7)) + "</article>"
             for i in range(100)]
    assert _texts(spark, *pages) == ["\n".join(f"{i} {k}" for k in range(7)) for i in range(100)]
