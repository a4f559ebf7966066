"""All pages, hosts and comments in this module are synthetic test data."""

import re
import time
from html import unescape
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowsteward.llm import alignment, queries
from rowsteward.llm.alignment import longest_common_subsequence
from rowsteward.llm.html_lines import extract_lines
from rowsteward.llm.page_text import extract_main_text, select_main_lines
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted

_PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def run_extraction(spark, rows: list[tuple], *columns: str) -> list[tuple]:
    return collect_sorted(
        extract_main_text(with_conflicting_columns(table(spark, _PAGE_SCHEMA, rows))),
        "page_id",
        *(columns or ["text"]),
    )


def extract_single_page_text(html: str) -> str:
    """Extract the main text of a page without a partner page to diff against."""
    lines = extract_lines(html)
    return "\n".join(lines[i].text for i in select_main_lines(lines, None))


@given(*[st.lists(st.integers(0, 4), max_size=30)] * 2, st.sampled_from([1, 5, 4096]))
def test_alignment_returns_longest_common_subsequence(left, right, strip_bits):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            diagonal = lcs_lengths[i][j] + (left_item == right_item)
            lcs_lengths[i + 1][j + 1] = max(
                diagonal, lcs_lengths[i][j + 1], lcs_lengths[i + 1][j]
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP_BITS", strip_bits)
        indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_lengths[-1][-1]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "plain &amp;amp; 1 < 2 &#x1F600; &#233;&nbsp;\n x &bogus;",
            "plain &amp; 1 < 2 😀 é x &bogus;",
        ),
        (
            "<P>un<b>bro</b>ken <a href='/a>b'>link</a> here<p>next<br>line</P>",
            "unbroken link here\nnext\nline",
        ),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->text<!-- open",
            "text",
        ),
        (
            "<p>a<span hidden>x</span><button>y</button><i style='display: none'>z</i><svg/>b",
            "ab",
        ),
        ("<ul><li>one<li class=ad>buy<li>two</ul>", "one\ntwo"),
        (
            "<article><table><tr><td>a<td>b<tr><th>c</table><pre><i class=comment># d</i></pre>",
            "a\nb\nc\n# d",
        ),
        (
            "<article><header><h1>T</h1>by me</header>b<footer>f</footer><article>c</article></article>x",
            "T\nb",
        ),
        (
            "<div class='page sidebar-left'><main><p>m</p><div id=userComments>c</div></main><p>s</div>",
            "m",
        ),
        (
            "<form><div class=menu>m</div><div><h1>T</h1><p>body</p></div><form>q</form></form>",
            "T\nbody",
        ),
        (
            "<div class=has-sidebar><section id=related-work><p>b<div role=banner>n</div><form>q",
            "b",
        ),
        (
            "<div><a href=/>Home</a></div><div class=a><h2>T</h2><div class=b>body text</div></div>end",
            "T\nbody text",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
    ],
)
def test_parses_html_leniently(html, expected):
    assert extract_single_page_text(html) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</b>", "<a x='", "<!--", "<script ", "<p><b>x", "<", "&#00", "9", "<i "],
)
def test_parses_adversarial_html_in_linear_time(piece):
    start = time.process_time()
    extract_single_page_text("&#" + piece * 50_000)
    assert time.process_time() - start < 5


def make_site_pages(
    rng: Random, host: str, layout: str, count: int
) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, article text) tuples whose markup does not distinguish template from article."""
    header, footer = (
        "".join(f"<p>{prose(rng, 30)}</p>" for _ in range(3)) for _ in range(2)
    )
    articles = [
        [prose(rng, rng.randint(8, 30)) for _ in range(rng.randint(1, 4))]
        for _ in range(count)
    ]
    return [
        (
            f"https://{host}/{rng.random()}",
            layout.format(header, "<p>".join(["", *article]), footer),
            "\n".join(article),
        )
        for article in articles
    ]


@pytest.mark.parametrize("ranges", [1, 17])
def test_removes_unmarked_templates_and_pairing_matches_brute_force(
    spark, tune, ranges
):
    tune("spark.sql.shuffle.partitions", ranges)
    rng = Random(1)
    pages = make_site_pages(rng, "big.example/news", "{}{}{}", 40) + make_site_pages(
        rng, "big.example/shop", "<div>{}</div>" * 3, 20
    )
    pages += make_site_pages(
        rng,
        "small.example",
        "<article><div class=x>{}</div>{}<div class=y>{}</div></article>",
        2,
    )
    pages += make_site_pages(
        rng, "old.example", "<table><tr><td>{}<td>{}<td>{}</table>", 3
    )
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)]
    actual = run_extraction(spark, rows, "text", "n_template_lines", "partner_url")
    assert [row[1:3] for row in actual] == [(article, 6) for _, _, article in pages]
    for (url, *_), (*_, partner_url) in zip(pages, actual):
        max_prefix_length = max(
            len(commonprefix([url, other_url]))
            for other_url, *_ in pages
            if other_url != url
        )
        assert len(commonprefix([url, partner_url])) == max_prefix_length


def test_preserves_text_of_duplicate_pages_and_shared_quotes(spark):
    def make_page(*blocks: str) -> str:
        return f"<p>Site notice</p><div><p>{'<p>'.join(blocks)}</div><p>All rights reserved</p>"

    first = ["The first story", "A famous quote", "ends here"]
    second = ["Another tale", "A famous quote", "goes on"]
    article_html = "<article><h1>{}</h1><p>A common license line</p></article>"
    rows = [
        (1, "http://a.example/1", make_page(*first)),
        (2, "HTTP://www.A.example:80/1?copy", make_page(*first)),
    ]
    rows += [
        (0, "//a.example/0", make_page(*second)),
        (3, "a.example/2#top", make_page(*second)),
    ]
    rows += [
        (page_id, f"http://b.example/{page_id}", article_html.format(page_id // 2))
        for page_id in (4, 5, 6)
    ]
    articles = ["\n".join(blocks) for blocks in (second, first, first, second)]
    assert run_extraction(spark, rows) == list(
        enumerate([*articles, *(f"{n}\nA common license line" for n in "223")])
    )


def test_handles_nulls_duplicates_and_very_long_pages(spark):
    duplicate_row = (3, "http://a.example/x", "<p>Twice 😀")
    page_lines = [
        [f"{'shared' if line % 2 else page} {line}" for line in range(40_001)]
        for page in "bc"
    ]
    rows = [
        (None, None, None),
        (1, "not a url", ""),
        (2, None, "<p>Alone"),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (4 + i, f"http://b.example/{i}", "<p>".join(lines))
        for i, lines in enumerate(page_lines)
    ]
    texts = ["", "", "Alone", "Twice 😀", "Twice 😀", *map("\n".join, page_lines)]
    assert run_extraction(spark, rows, "text", "n_chars") == [
        (row[0], text, len(text)) for row, text in zip(rows, texts)
    ]
    assert run_extraction(spark, []) == []


def test_partner_tie_break_prefers_earlier_page(spark):
    rows = [
        (page_id, f"http://a.example/{name}", f"<p>{name}")
        for page_id, name in enumerate("abc")
    ]
    assert [url[-1] for _, url in run_extraction(spark, rows, "partner_url")] == [
        "b",
        "a",
        "b",
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet")
    actual = collect_sorted(
        queries.page_texts(spark, medium_dir), "page_id", "url", "text"
    )
    assert actual == [
        (page_id, url, extract_article(html))
        for page_id, url, html in collect_sorted(pages_df)
    ]
    assert get_physical_plan(extract_main_text(pages_df)).count("Exchange") == 1
