"""All HTML pages in these tests, including the malformed ones, are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugemill.llm import html_extraction
from gaugemill.llm.html_blocks import FURNITURE, parse_blocks
from gaugemill.llm.html_extraction import extract_main_text
from gaugemill.llm.suffix_array import count_sharing_pages
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import random_text

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, hosts_and_pages, **options):
    rows = [
        (i, f"https://{host}/{i}", html)
        for i, (host, html) in enumerate(hosts_and_pages)
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA), **options)
    return [row.text for row in sorted(result_df.collect())]


def make_non_semantic_page(page_number, *paragraphs):
    """Build a page with no semantic markup and one of three ads."""
    links = "".join(
        f'<div><a href="/{page_number}/{word}">{word}</a></div>' for word in "xyz"
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f'<body><div class="t">{links}</div><div class="u">{random_text(f"advert {page_number % 3}", 9)}</div>'
        f'<div class="v">{body}</div><div class="w">{random_text("legal", 20)} page {page_number}</div></body>'
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 6))
def test_suffix_array_matches_brute_force_search(pages, length):
    tokens = [
        code for i, page in enumerate(pages) for code in [*page.encode(), 200 + i]
    ]
    page_ids = [i for i, page in enumerate(pages) for _ in range(len(page) + 1)]
    expected = []
    for page in pages:
        starts = range(len(page) - length + 1)
        page_counts = {
            s: sum(page[s : s + length] in other for other in pages) for s in starts
        }
        for pos in range(len(page) + 1):
            expected.append(
                max(page_counts.get(pos - offset, 1) for offset in range(length))
            )
    assert (
        count_sharing_pages(np.array(tokens), np.array(page_ids), length).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["a bc d", "<e> &amp; é f"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2<br>3</p></div></p>4<a href="cut', ["1 < 2", "3", "4"]),
        (
            '<p>a<span class="ad">b</span>c<span hidden>d<br>e</span></p><svg/>f',
            ["ac", "f"],
        ),
        ('<ul><li class="ad">a<li>b</ul><nav><div>c</nav>d<script>e', ["b", "d"]),
        (f"&#{'9' * 5000};&#xD800;&am", ["\ufffd\ufffd&am"]),
        (
            '<p class="notice">a<div>b</div><div class="headline shadow">c</div>',
            ["b", "c"],
        ),
    ],
    ids=lambda case: str(case)[:20],
)
def test_parse_blocks_extracts_content_text(html, expected):
    assert [
        block.text for block in parse_blocks(html, {}) if block.zone > FURNITURE
    ] == expected


@pytest.mark.parametrize("batch_bytes", [1 << 20, 40_000])
def test_detects_boilerplate_from_repetition_alone(spark, batch_bytes):
    """A quotation shared by every fifth article is kept, as is the footer text on another host."""
    articles = [
        [random_text(i), random_text("quotation" if i % 5 == 0 else -i - 999)]
        for i in range(150)
    ]
    pages = [
        ("a.example", make_non_semantic_page(i, *texts))
        for i, texts in enumerate(articles)
    ]
    pages.append(("b.example", f"<div>{random_text('legal', 20)}</div><p>own</p>"))
    expected = [
        "\n".join(texts) for texts in [*articles, [random_text("legal", 20), "own"]]
    ]
    assert extract_texts(spark, pages, batch_bytes=batch_bytes) == expected


def test_detects_rare_boilerplate_across_batches(spark):
    """Ads on only two pages are removed; a quotation on two pages and duplicate pages are kept."""
    articles = [
        [random_text(i), random_text("quotation" if i < 2 else -i - 999)]
        for i in range(24)
    ]
    pages = [
        (
            "a.example",
            f'<div class="u">{random_text(f"advert {i // 2}", 12)}</div><p>{first}<p>{second}',
        )
        for i, (first, second) in enumerate(articles)
    ]
    expected = ["\n".join(texts) for texts in articles]
    texts = extract_texts(
        spark, [*pages, *pages[4:], ("a.example", None)], batch_bytes=1500
    )
    assert texts == [*expected, *expected[4:], ""]


@pytest.mark.parametrize(("pleas", "stays"), [(15, True), (16, False)])
def test_site_wide_threshold_is_a_fraction_of_all_host_pages(spark, pleas, stays):
    articles = [
        [random_text(i)] + [random_text("plea")] * (i < pleas) for i in range(20)
    ]
    pages = [("a.example", "<article><p>" + "<p>".join(texts)) for texts in articles]
    expected = ["\n".join(texts if stays else texts[:1]) for texts in articles]
    assert extract_texts(spark, pages, batch_bytes=1000) == expected


def test_shuffles_only_site_wide_candidate_runs(spark, monkeypatch):
    shuffled_count = spark.sparkContext.accumulator(0)
    packed_runs = html_extraction.packed_runs

    def packed_runs_spy(runs, *args):
        shuffled_count.add(len(runs))
        return packed_runs(runs, *args)

    monkeypatch.setattr(html_extraction, "packed_runs", packed_runs_spy)
    articles = [random_text(i, 500) for i in range(30)]
    pages = [
        ("a.example", f"<article><p>{text}<p>{random_text('plea', 20)}")
        for text in articles
    ]
    assert extract_texts(spark, pages, batch_bytes=10_000) == articles
    assert 0 < shuffled_count.value < 30 * 50


def test_detects_site_wide_boilerplate_in_very_long_articles(spark):
    articles = [random_text(i, 10_000) for i in range(9)]
    pages = [
        ("a.example", f"<article><p>{text}<p>{random_text('plea', 20)}")
        for text in articles
    ]
    assert extract_texts(spark, pages, batch_bytes=150_000) == articles


def test_keeps_repeated_text_in_article_element_unless_site_wide(spark):
    def make_page(i):
        return (
            f"<header>{random_text(f'h{i}')}</header><div>{random_text(f't{i}')}</div><article><header><h1>{i}"
            f"</h1></header><p>{random_text(i // 2)}</p><p>{random_text('plea')}</p><section id=comments>"
            f"<article>{random_text(f'c{i}')}</article></section></article><form>{random_text(f'f{i}')}</form>"
        )

    pages = [("a.example", make_page(i)) for i in range(10)] + [
        ("lone.example", make_page(10))
    ]
    expected = [f"{i}\n{random_text(i // 2)}" for i in range(10)] + [
        f"10\n{random_text(5)}\n{random_text('plea')}"
    ]
    assert extract_texts(spark, pages) == expected


def test_duplicate_and_near_duplicate_pages_keep_their_content(spark):
    duplicates = [("a.example", make_non_semantic_page(0, random_text(1)))] * 20
    variants = [
        ("b.example", f"<article><h1>{i}</h1><p>{random_text(3)}") for i in range(9)
    ]
    texts = extract_texts(
        spark,
        [
            *duplicates,
            ("a.example", make_non_semantic_page(0, random_text(2))),
            *variants,
        ],
    )
    assert texts == [random_text(1)] * 20 + [random_text(2)] + [
        f"{i}\n{random_text(3)}" for i in range(9)
    ]


def test_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<p>𝄞</p>"),
        (4, "//c.example", "<nav>a"),
    ]
    rows += [(5, "d.example", "<div>" * 5000 + long_text)] * 2
    pages_df = make_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS batch", "3 AS text"
    )
    texts = ["", "", "𝄞", "", long_text, long_text]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert_rows(extract_main_text(pages_df), expected)


def test_empty_input(spark):
    assert_rows(extract_main_text(make_df(spark, [], PAGE_SCHEMA)), [])
