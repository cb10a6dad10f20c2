"""Tests for main text extraction using markup and site style trees. All sites and pages are synthetic."""

import pytest

from centavo.llm import dom
from centavo.llm.html_extraction import extract_main_text, parse_pages, build_style_tree
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "url string, html string"


def run_extraction(spark, rows: list[tuple]) -> list[tuple]:
    return collect_rows(extract_main_text(table(spark, PAGES_SCHEMA, rows)))


def make_page_without_semantic_markup(page_number: int) -> str:
    """Build a page whose boilerplate can only be detected by comparing pages from the same site."""
    breadcrumb = "<div>You are here</div>" if page_number == 0 else ""
    return (
        f"<div class=a><div>Home</div><div>About us</div><div>All our stories</div>{breadcrumb}</div>"
        f"<div id=b{page_number}><h2>Summary</h2><p>{generate_text(page_number, 30)}</p>"
        "<div>Tell your friends about this story</div></div>All rights reserved"
    )


@pytest.mark.usefixtures("as_at_scale")
def test_learns_site_template_per_host(spark):
    site_pages = [
        (f"https://user@NEWS.example:80{n}/{n}", make_page_without_semantic_markup(n))
        for n in range(120)
    ]
    other_host_page = (
        "https://other.example/?from=//news.example",
        make_page_without_semantic_markup(1),
    )
    expected = [
        (url, f"Summary {generate_text(n, 30)}")
        for n, (url, _) in enumerate(site_pages)
    ]
    full_text = (
        f"Home About us All our stories Summary {generate_text(1, 30)} "
        "Tell your friends about this story All rights reserved"
    )
    assert_same_rows(
        run_extraction(spark, [*site_pages, other_host_page]),
        [*expected, (other_host_page[0], full_text)],
    )


def test_importance_is_weighted_combination_of_two_entropies(spark):
    pages = [
        ("//a", f"<div>fixed</div><ul>pair {n // 2}</ul><ol>own {n}</ol>")
        for n in range(4)
    ]
    nodes = build_style_tree(parse_pages(table(spark, PAGES_SCHEMA, pages)))
    importance_by_node = dict(collect_rows(nodes.select("node", "importance")))
    leaves = [block.leaf for block in dom.parse("a", pages[0][1])[1]]
    assert [importance_by_node[leaf] for leaf in leaves] == pytest.approx(
        [0, 0.9 * 0.5, 0.9]
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt;&#x1F600;\n\t c<br>d<p>e<b>f</b>g",
            "a &amp; <b>😀 c d efg",
        ),
        (
            '<title>t</title><script>var p="</p>";</script><style>p{}</style><!-- c -->x',
            "x",
        ),
        (
            "<header>h</header><nav>n</nav>x<aside>a</aside><form>f</form><footer>f</footer>",
            "x",
        ),
        (
            "<div class=ad>a</div><div id=cookieNotice>c</div><div class='lead shadow'>x</div>",
            "x",
        ),
        (
            "out<article><header><h1>t</h1></header>x<ol class=comments><li>c</ol></article>",
            "t x",
        ),
        (
            "<form><div class=has-sidebar><main>x<div role=navigation>n</div></main></form>",
            "x",
        ),
        (
            "<article>x</article><section id=comments><article>c</article></section>",
            "x",
        ),
        ("<p class=ad>a<p>x <span class=ad>a</span> y<p hidden>h<p>z", "x y z"),
        (
            "<ul><li class=ad>a<li>x</ul><table><tr><td class=nav>n<td>y<tr><td>z</table>",
            "x y z",
        ),
        ("</div></p><p><b>x<br><p>y</article><i style='display: none'>h</i>", "x y"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![bogus[ ]]>1 < 2", "1 < 2"),
        ("<p>cut &amp off<a href='/half", "cut & off"),
        (
            "<div><a href=/>Home</a> | <a href=/a>News</a></div><p>See <a href=/b>it</a>",
            "See it",
        ),
        (
            "<div>a teaser</div><div id=content>the longer story</div>",
            "the longer story",
        ),
        (
            "<div class=content>a box</div><div>the longer story</div>",
            "a box the longer story",
        ),
    ],
    ids=range(16),
)
def test_markup_determines_eligible_content_blocks(html, expected):
    assert (
        " ".join(block.text for block in dom.parse("", html)[1] if block.eligible)
        == expected
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 50) for n in range(5000)]
    duplicates = [
        ("http://mirror.example/", "<nav>menu</nav><p>the only story</p>")
    ] * 5
    rows = [
        (None, None),
        (None, ""),
        ("no url", "plain"),
        ("", "<p>".join(paragraphs)),
        *duplicates,
    ]
    expected = [(None, ""), (None, ""), ("no url", "plain"), ("", " ".join(paragraphs))]
    assert_same_rows(
        run_extraction(spark, rows),
        expected + [(duplicates[0][0], "the only story")] * 5,
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_preserves_extra_columns_with_conflicting_names(spark):
    result = extract_main_text(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, [("a", "x")]), "text", "blocks"
        )
    )
    assert_conflicting_columns_preserved(result)
    assert result.first().text == "x"
