"""Test main-text extraction using synthetic pages and hosts."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq

from lotwise.llm import queries
from lotwise.llm.page_templates import extract_main_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import random_words, table, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# This markup has no semantic hints, so boilerplate can only be detected by comparing pages.
NON_SEMANTIC_HTML = """<body><div>The Daily Example, your source for everything that happens, since the year dot</div>
<div class=k1><div class=k2><h2>{title}</h2><div class=k3>Tell your friends about this story!</div>{body}</div>
<div class=k4><p>Weather: {weather}</p></div></div><div>{terms}</div></body>"""


def test_template_removes_boilerplate_from_non_semantic_markup(spark):
    rows, expected = [], []
    for n in range(12):
        title, *paragraphs = (
            " ".join(random_words(10 * n + part, 12)) for part in range(2 + n % 3)
        )
        paragraphs.append("A sentence that every article quotes.")
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        page = NON_SEMANTIC_HTML.format(
            title=title, body=body, weather=n, terms="<p>All rights reserved.</p>" * 80
        )
        rows.append((n, f"https://{'News' if n % 2 else 'news'}.example:80/{n}", page))
        expected.append((n, "\n".join([title, *paragraphs]), True))
    pages = with_extra_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "text", "page", "tokens"
    )
    assert (
        collect_sorted_rows(extract_main_text(pages), "page_id", "text", "by_template")
        == expected
    )


def test_prefers_article_with_headline_over_longer_unmarked_comments(spark):
    rows, expected = [], []
    for n in range(6):
        first, second, *comments = (
            " ".join(random_words(10 * n + part, 30)) for part in range(6)
        )
        article = f"<div class=a><div class=b><h1>Title {n}</h1></div><div class=c><p>{first}<p>{second}</div></div>"
        comments_html = "".join(
            f"<div class=e><p>{comment}</div>" for comment in comments
        )
        rows.append(
            (
                n,
                "http://a.example",
                f"<h1>Site name</h1>{article}<div class=d>{comments_html}</div>",
            )
        )
        expected.append((n, f"Title {n}\n{first}\n{second}"))
    assert (
        collect_sorted_rows(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )


def test_inconsistent_element_order_produces_no_template(spark):
    def build_page(n: int) -> str:
        parts = ["<h2>Always here</h2>", f"<p>story {n}</p>"]
        return f"<div>{''.join(parts if n % 2 else reversed(parts))}</div>"

    actual = extract_main_text(
        table(
            spark,
            [(n, "http://a.example", build_page(n)) for n in range(6)],
            PAGES_SCHEMA,
        )
    ).collect()
    assert all("Always here" in row.text and not row.by_template for row in actual)


def test_duplicate_articles_are_not_treated_as_template(spark):
    rows = [
        (
            n,
            "http://a.example",
            f"<div>visitor {n}</div><article><p>Same story</p></article>",
        )
        for n in range(5)
    ]
    rows += [(None, "http://b.example", "<div><p>Same story</p></div>")] * 5
    assert (
        collect_sorted_rows(extract_main_text(table(spark, rows, PAGES_SCHEMA)), "text")
        == [("Same story",)] * 10
    )


def test_handles_standalone_pages_and_malformed_html(spark):
    boilerplate = """<header>Site</header><nav>Menu</nav><aside>Side</aside><div class="top cookie-notice">Cookies</div>
        <form><label>Mail</label><input></form><section id=comments><article><p>First!</article></section>
        <div role=navigation>More</div><p hidden>Secret</p><footer>Foot</footer>"""
    cases = {
        None: "",
        "": "",
        boilerplate: "",
        "plain  text\n only, 1 < 2": "plain text only, 1 < 2",
        f"<title>T</title>{boilerplate}<article><h1>A</h1>{boilerplate}<p>b</article>": "A\nb",
        "<article><header><h1>Head</h1>by someone</header><p>x<span class=ad>buy</span>y</article>": "Head\nxy",
        "<P>&lt;a&gt; &amp;amp; &#x1F642;&nbsp;&eacute; wo<B>rd</P><p title='a > b'>c<br>d": "<a> &amp; 🙂 é word\nc\nd",
        "<script>var a = '</p><p>no';</script><!-- <p>no --><p>yes</i></div><style>p {": "yes",
        "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>Read <a href=x>this</a> one too": "Read this one too",
        "<form><div class=has-sidebar><main><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>": "a\nb\nc\nd\ne",
        "<div>" * 5_000 + "deep" + "</b>" * 5_000: "deep",
        f"<p>&#{'9' * 5_000};": "�",
        "<article>" + "<p>long page</p>" * 40_000: "\n".join(["long page"] * 40_000),
    }
    pages = table(
        spark, [(n, None, page) for n, page in enumerate(cases)], PAGES_SCHEMA
    )
    expected = [(n, text, len(text)) for n, text in enumerate(cases.values())]
    assert (
        collect_sorted_rows(extract_main_text(pages), "page_id", "text", "n_chars")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


def test_query_extracts_articles_from_sample_data(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist()
    actual = collect_sorted_rows(
        queries.page_texts(spark, str(data_root / "sf0.1")),
        "page_id",
        "url",
        "text",
        "by_template",
    )
    assert [row[:3] for row in actual] == sorted(
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    )
    assert sum(row[3] for row in actual) > 0.95 * len(actual)
