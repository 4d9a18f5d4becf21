"""Tests for main text extraction. All pages and URLs are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenbook.llm import queries
from evenbook.llm.html_blocks import parse_page
from evenbook.llm.site_templates import extract_main_text
from tests.support import collect_row_counts, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = """<p> </p> <div> </div> <li> <td> <b> </b> <a href=x> <nav> <script> </script> <svg>
    <!-- --> <![ <![CDATA[ <! <? </ < > & &#x110000; &#0; word </html> </> <br/> " ='""".split()


def main_text(page: str) -> str:
    return " ".join(block.text for block in parse_page(page)[0] if block.is_main)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>One\n\t t<b>w</b>o<br>3<p> 4 </p><div>5</div>6", "One two 3 4 5 6"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; a&nbsp;b", "<b> &amp; ééé a b"),
        (
            "<title>T</title><style>p{}</style><p>a<script>'</p>x'</script>b<!-- c -->",
            "ab",
        ),
        (
            "<header>site</header><nav>menu</nav>text<aside>side</aside><footer>f</footer>",
            "text",
        ),
        (
            "<p>outside<article><header><h1>Head</h1></header><p>body</article>",
            "Head body",
        ),
        (
            "<article>a <span class='ad-slot'>buy</span>b<form>mail</form></article>",
            "a b",
        ),
        (
            "<div>story</div><div id=comments><article>a long remark</article></div>",
            "story",
        ),
        (
            "<div class='has-sidebar'><h1>Head</h1>body<div class=sidebar>s</div></div>",
            "Head body",
        ),
        ("<form><h1>Head</h1><p>body<button>go</button></form>", "Head body"),
        (
            "<div><a href=a>Home</a> | <a href=b>News</a></div>see <a href=c>it</a>",
            "see it",
        ),
        ("<p hidden>a<p style='display: none'>b<p role=dialog>c<p class=shadow>d", "d"),
        ("<ul><li class=promo>a<li>b</ul><b><div class=ad>c</b>d</div>e", "b e"),
        (f"a<![if x]>b&#{'9' * 5_000};", "ab\N{REPLACEMENT CHARACTER}"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_expected_text_from_html(page, text):
    assert main_text(page) == text


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"])).map("".join))
def test_normalizes_whitespace_in_malformed_html(page):
    assert not re.search(r"^ | $|  |\n", main_text(page))


def test_parses_long_deeply_nested_pages_without_truncation():
    assert main_text("<div><b>word " * 30_000) == " ".join(["word"] * 30_000)


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = Counter()
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        collect_row_counts(
            queries.page_texts(spark, medium_dir).drop("n_template_blocks")
        )
        == expected
    )


def test_removes_unmarked_boilerplate_only_on_hosts_where_it_repeats(spark):
    header = "<div><p>Welcome</p><p>to <b>us</b></p></div>"
    quote = "<p>A saying.</p>"
    rows = [
        (
            n,
            f"https://A.example:80/{n}",
            f"{header}<div><p>Story {n} of <b>us</b></p><p>Bye</p></div>",
        )
        for n in range(6)
    ]
    rows += [(10, "http://b.example/", f"{header}<p>Other</p>")]
    rows += [
        (20 + n, f"http://c.example/?copy={n}", "<p>One article</p>") for n in range(6)
    ]
    rows += [
        (
            30 + n,
            "http://d.example/",
            f"<article><p>Post {n}{quote * (n % 2)}<p>Like it</article>",
        )
        for n in range(10)
    ]
    rows += [
        (40 + n, url, f"{header}<p>{n}") for n, url in enumerate([None, "no host"] * 4)
    ]
    text_by_page_id = dict(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows))
        .select("page_id", "text")
        .collect()
    )
    assert text_by_page_id == {
        **{n: f"Story {n} of us" for n in range(6)},
        10: "Welcome to us Other",
        **{20 + n: "One article" for n in range(6)},
        **{30 + n: f"Post {n}" + " A saying." * (n % 2) for n in range(10)},
        **{40 + n: f"Welcome to us {n}" for n in range(8)},
    }


def test_removes_unmarked_rotating_ads_but_keeps_duplicated_articles(spark):
    def make_page(story_id: int, ad_id: int) -> str:
        body = f"<h1>Title {story_id}</h1><p>{f'Story {story_id}. ' * 9}</p>"
        return f"<div class='box n{story_id}'>Buy {ad_id}</div><div class=body>{body}</div>"

    rows = [
        (n, "http://a.example/", make_page(n, n % 8 if n else 99)) for n in range(41)
    ]
    rows += [
        (n // 5, "http://copies.example/", make_page(n // 5, n % 8)) for n in range(40)
    ]
    extracted_rows = extract_main_text(create_df(spark, PAGES_SCHEMA, rows)).collect()
    assert all(
        row.text == f"Title {row.page_id}" + f" Story {row.page_id}." * 9
        for row in extracted_rows
    )


def test_returns_one_output_row_per_edge_case_row(spark):
    rows = [(None, None, None), (1, "", ""), *[(2, "http://a.example", "x")] * 5]
    pages_df = create_df(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS blocks"
    )
    row_counts = collect_row_counts(extract_main_text(pages_df), "page_id", "text")
    assert row_counts == {(None, ""): 1, (1, ""): 1, (2, "x"): 5}


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).count() == 0
