"""Tests for HTML parsing, template inference and article extraction. All pages are synthetic."""

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings, strategies

from lodgelens.llm import queries
from lodgelens.llm.html_blocks import parse
from lodgelens.llm.html_extraction import infer_templates, extract_main_text
from lodgelens.llm.html_template import Template
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import generate_text


def extract_without_template(html):
    return Template().main_text(parse(html))


def make_non_semantic_page(rng, lines):
    """Build a page with no semantic tags or class names to identify its sections."""
    links = "".join(
        f"<li><a href=/>{generate_text(rng, 6)}</a>" for _ in range(rng.randint(3, 30))
    )
    replies = "".join(
        f"<div class=r><div class=u>{generate_text(rng, 2)}</div><p>{generate_text(rng, 25)}</div>"
        for _ in range(rng.randint(0, 9))
    )
    ad = f"<div class=o>{generate_text(Random(rng.randrange(2)), 150)}</div>"
    signup = "<div class=k><p>Members only</p><p>Join us today</p></div>" * rng.randint(
        0, 1
    )
    body = "".join(f"<p>{line}</p>" for line in lines)
    return (
        f"<div class=a>{generate_text(Random(9), 200)}</div><div class=b><ul>{links}</ul></div>"
        f"<div class=c><p>Reading time is short</p>{body}{ad}{signup}<ul class=m>{links}</ul>"
        f"<p>Tell your friends</p></div><div class=d>{replies}</div>{ad}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \n\t<b>b</b>c &amp;lt; &#233;&#x1F33F; &nosuch; 1 < 2",
            "a bc &lt; é\U0001f33f &nosuch; 1 < 2",
        ),
        ("<P><b>a<br><p>b</i></P><ul><li>c<li>d</ul>", "a\nb\nc\nd"),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT><p title="a>b">c<!-- <p>d --></p><style>e',
            "c",
        ),
        (
            "<p>a<span class='x ad'>b</span><button>c</button><i hidden>d</i><svg/>e",
            "ae",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>by</header><p>a</article>",
            "T\na",
        ),
        (
            "<h1>T</h1><div><p>long text</p></div><div id=comments><p>much longer reply",
            "T\nlong text",
        ),
        (
            "<form><div class=has-sidebar><main><p>a</p><aside>bbb</aside></main>ccc</div></form>",
            "a",
        ),
        (
            "<article><p>a</p><section><p>long</p></section><table><tr><td>c<td>d</table>",
            "a\nlong\nc\nd",
        ),
        ("<div><div>a</div><div>b</div></div><nav>ccc</nav>", "a\nb"),
        ("<article><p><a href=x>all a link</a></p></article>", "all a link"),
        ("bare text", "bare text"),
        ("<footer>x</footer><!-- open", ""),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert extract_without_template(html) == text


TAGS = "<p> </p> <div> </div> <a> <li> <td> <nav> <main> <h1> <script> <!--".split()
HTML_FRAGMENTS = [*TAGS, *'<>/="&x \n', "&#0;", "&#xD800;"]


@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)).map("".join))
@settings(deadline=None, max_examples=500, database=None)
def test_arbitrary_html_yields_trimmed_non_empty_lines(html):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_without_template(html).splitlines()
    )


def test_inferred_template_removes_boilerplate(spark_at_scale):
    rng = Random(1)
    articles = [
        [generate_text(rng, 30) for _ in range(rng.randint(0, 5))] for _ in range(60)
    ]
    # Lines shared by many articles and duplicated articles must still be treated as content.
    articles += [[generate_text(rng, 30), "A much quoted line"] for _ in range(30)] + [
        articles[1]
    ] * 40
    rows = [
        ("a.example", make_non_semantic_page(rng, lines), "\n".join(lines))
        for lines in articles
    ]
    pages = create_df(spark_at_scale, rows, "url string, html string")
    assert_same_rows(extract_main_text(pages), rows)
    assert all(extract_without_template(html) != text for _, html, text in rows)

    unseen_rows = [
        ("http://A.example/new", make_non_semantic_page(rng, ["Just in"]), "Just in")
    ]
    unseen_pages = create_df(spark_at_scale, unseen_rows, "url string, html string")
    assert_same_rows(
        extract_main_text(unseen_pages, infer_templates(pages)), unseen_rows
    )


def test_infers_template_for_section_with_one_percent_of_host_pages(spark):
    rng = Random(3)
    articles = [
        [generate_text(rng, 30) for _ in range(rng.randint(1, 5))] for _ in range(60)
    ]
    rows = [
        ("a.example", make_non_semantic_page(rng, lines), "\n".join(lines))
        for lines in articles
    ]
    assert all(extract_without_template(html) != text for _, html, text in rows)
    rows += [
        ("a.example", f"<article><p>Item {n}</article>", f"Item {n}")
        for n in range(5940)
    ]
    rows += [("b.example", f"<p>Note {n}", f"Note {n}") for n in range(5)]
    rows += [("a.example", None, ""), (None, "<p>a", "a")]
    pages = create_df(spark, rows, "url string, html string")
    templates = infer_templates(pages)
    assert_same_rows(extract_main_text(pages, templates), rows)
    assert_same_rows(extract_main_text(pages, templates, large_above=5), rows)


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div><div><h1>{title}</h1><p>{text}</div><div><p>{reply}</div><div>Legal",
        "<table><tr><td>{menu}<td><h1>{title}</h1>{text}<td>{reply}<tr><td>Legal</table>",
        "<div id=a><h1>Site</h1>{menu}</div><h1>{title}</h1><div id=b>{text}</div><div>{reply}",
        "<article><h1>{title}</h1><p class=n>Offer {n}<p>{text}</article><article><p>{reply}",
        "<title>{title} - Site</title><div><p>{reply}</div><div><h2>{title}</h2><p>{text}</div>",
        "<form><div class=sidebar-left>{menu}<div><h1>{title}</h1><p>{text}</div></div></form>",
        "<div><h1>{title}</h1><div class=t>{text}</div><div class=r><div><p>{reply}</div></div>",
    ],
)
def test_extracts_article_from_ambiguous_layouts(spark, layout):
    rng, rows = Random(2), []
    for n in range(60):
        title = generate_text(rng, 4)
        text = generate_text(rng, 10 + n)
        menu = f"<a>{generate_text(rng, 30)}</a>"
        html = layout.format(
            title=title, text=text, menu=menu, reply=generate_text(rng, 20), n=n % 2
        )
        rows.append(("a.example", html, f"{title}\n{text}"))
    assert_same_rows(
        extract_main_text(create_df(spark, rows, "url string, html string")), rows
    )


def test_query_returns_full_article_text(spark, data_dir):
    expected = []
    for page in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, data_dir), expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    lines = [f"line {i}" for i in range(50_000)]
    rows = [
        (None, None, ""),
        ("", "", ""),
        (None, "<p>a", "a"),
        ("a.example", None, ""),
    ]
    rows += [("a.example", "<p>".join(["", *lines]), "\n".join(lines))]
    rows += [
        ("b.example", "<div>" * 20_000 + "deep", "deep"),
        (None, f"&#{'9' * 5000};", "�"),
    ]
    rows += [("copies.example", "<h1>T</h1><p>a<p>b", "T\na\nb")] * 6
    pages = create_df(spark, rows, "url string, html string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS classes", "3 AS text")
    expected = [(url, html, 1, 2, text) for url, html, text in rows]
    assert_same_rows(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()
