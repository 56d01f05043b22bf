"""All sites and pages in this file, including the malformed markup, are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.extraction import longest_common_subsequence, with_main_text
from airtally.llm.html_lines import extract_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, stored_rows, table, with_extra_columns

PAGE_SCHEMA = "url string, html string, expected string"


def assert_extracted(spark, rows, **options):
    result_df = with_main_text(
        with_extra_columns(table(spark, rows, PAGE_SCHEMA), "digest", "page", "text"),
        **options,
    )
    assert_same_rows(
        result_df.select("url", "text", "digest"),
        ((url, text, "digest") for url, _, text in rows),
    )


def make_templated_page(section, *paragraphs):
    """Build a page whose markup does not distinguish main content from boilerplate."""
    lines = ["Welcome", f"Section {section}", *paragraphs, "All rights reserved"]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_job_extracts_exact_article_text(spark, small_dir):
    def build_expected_row(row):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return row["page_id"], row["url"], text, len(text)

    result_df = queries.page_texts(spark, small_dir).drop("n_shared_lines")
    assert_same_rows(
        result_df, map(build_expected_row, stored_rows(small_dir, "pages"))
    )


@pytest.mark.parametrize("ranges", [3, 40])
def test_page_diffing_detects_templates_regardless_of_partition_count(spark, ranges):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", ranges)
    rows = [
        (
            f"https://Site.example/{n % 9}/{n}?x=1",
            make_templated_page(n % 9, prose(n, 9), "Sign up!", f"end {n}"),
            text,
        )
        for n in range(120)
        for text in [f"{prose(n, 9)}\nend {n}"]
    ]
    assert_extracted(session, rows)


def test_preserves_content_shared_by_duplicates_other_hosts_and_quotations(spark):
    full_text = "Welcome\nSection a\nalone\nAll rights reserved"
    rows = [
        *(
            (
                f"http://a.example/story?copy={n}",
                make_templated_page("a", "the story"),
                "the story",
            )
            for n in (1, 2, 2, 3)
        ),
        ("http://a.example/zebra", make_templated_page("a", "another"), "another"),
        ("http://b.example/story", make_templated_page("a", "alone"), full_text),
        (None, make_templated_page("a", "alone"), full_text),
        *(
            (
                f"http://c.example/{n}",
                f"<article><p>Quote<p>own {n}</p><div>Print</div></article>",
                f"Quote\nown {n}",
            )
            for n in range(4)
        ),
        ("http://a.example/null", None, ""),
        ("http://a.example/empty", "", ""),
        ("http://d.example/long", "<p>x" * 50_000, "\n".join("x" * 50_000)),
    ]
    assert_extracted(spark, rows)


def test_removes_template_regardless_of_duplicate_count(spark):
    rows = [
        *(
            (
                f"http://a.example/story?utm={n}",
                make_templated_page("a", "the story"),
                "the story",
            )
            for n in range(300)
        ),
        ("http://a.example/zebra", make_templated_page("a", "another"), "another"),
        *(
            (
                f"http://b.example/list/{n}",
                make_templated_page("b", *"x" * n),
                "\n".join("x" * n),
            )
            for n in range(1, 30)
        ),
        ("http://b.example/zebra", make_templated_page("b", "another"), "another"),
        *(
            (
                f"http://c.example/{n}",
                make_templated_page("a", "the story"),
                "Welcome\nSection a\nthe story\nAll rights reserved",
            )
            for n in range(10)
        ),
    ]
    assert_extracted(spark, rows)


def test_markup_heuristics_remove_page_specific_boilerplate(spark):
    expected_by_html = {
        "<header><h1>Site</h1></header><nav>a</nav><main>b<article><header><h1>T</h1>by me</header><p>c": "T\nc",
        "<div class='has-sidebar'><p>a<div id=sidebar-left><p>b</div><p>c<div class='ad_slot'>d</div></div>": "a\nc",
        "<article><p>a</p><form><p>b</form></article><section id='comments'><article><p>c</article></section>": "a",
        "<div><a href='/'>Home</a> | <a href='/x'>News</a></div><p>See <a href='a>b'>this</a> one": "See this one",
        "<p hidden>a<p style='display: none'>b<p>c<svg/><button>d</button><div role=navigation>e</div>": "c",
        "<div>a</div><div id=content><div class='post-header'><h1>T</h1>by me</div><p>b</div><p>c": "T\nb",
        "<form><main><p>a</p><aside>b</aside></main></form><footer>c</footer>": "a",
    }
    assert_extracted(
        spark, [(None, body, text) for body, text in expected_by_html.items()]
    )


def test_empty_table(spark):
    assert_extracted(spark, [])


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<title>t</title><SCRIPT>a='</p>'</SCRIPT><style>p{}</style><!-- <p>c --><p>a<b>b</b>\n c",
            ["ab c"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp; 1 < 2<br>next",
            ["<p> &amp; é😀 1 < 2", "next"],
        ),
        (
            "</div></b><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<p title='",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_extract_lines(page, lines):
    assert [line.text for line in extract_lines(page)] == lines


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</x>", "<a href='", "<", "<!--", "<script>", "<b><i></p>", "&#9"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert len(extract_lines(piece * 100_000 + "9" * 10_000)) <= 1


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (left_item == right_item),
                lengths[i][j + 1],
                lengths[i + 1][j],
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == lengths[-1][-1] and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)
