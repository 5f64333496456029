"""Test main-text extraction on synthetic pages with various layouts."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkset.llm import LineBlocks, extract_main_text
from linkset.llm.extraction import extract_page_text, find_content_range
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 30)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}<p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p><p>End."
)
ARTICLE_TEXT = f"Title {FIRST} Yes. one two {SECOND} End."
MENU_HTML = "".join(f'<li><a href="/{i}">Section {i}</a> | </li>' for i in range(40))
BLOCKS = ["Title", FIRST, "Yes.", "one<br>two", SECOND, "End."]
HTML_FRAGMENTS = [
    *"<>/'\"= &a",
    "<p>",
    "</p>",
    "<div",
    "<a href>",
    "<!--",
    "<td>",
    "<tr>",
    "</html>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{NOISE}</aside><form><p>{NOISE}</form><article>{NOISE}</article></article>
        <section><p>{NOISE * 9}</p></section></main><footer>{NOISE}""",
    "classes": f"""<div class="page with-sidebar"><div id="cookieBar">{NOISE}</div>
        <div class=post>{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div><p hidden>{NOISE}</div>
        <div class="comments">{f"<p>{NOISE}" * 2}</div></div>""",
    "unmarked": f"""<div class=a>{MENU_HTML}</div><div class=b>{NOISE}</div><div class=c>{ARTICLE_HTML}</div>
        <div class=d>{f"<div class=e><p>Reader</p><p>{NOISE}</p></div>" * 9}</div><div>{NOISE}""",
    "bare": f"<div>{MENU_HTML}</div><div>{NOISE}</div><div>{ARTICLE_HTML}</div><div>{NOISE}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{'<br><br>'.join(BLOCKS)}<tr><td>{NOISE}</table>",
    "divisions": f"""<div>{NOISE}</div><div><h1>Title</h1>
        {"".join(f"<div class=t>{block}</div>" for block in BLOCKS[1:])}</div><div>{NOISE}</div>""",
    "form": f"<form><ul>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>{f'<article><p>{NOISE}</article>' * 3}</div>",
    "site name": f"""<div><div><h1>Site</h1></div><div class=m>{MENU_HTML}</div><div>{NOISE}</div>
        <div class=c>{ARTICLE_HTML.replace("h1", "h2")}</div></div>""",
    "sections": f"""<div><h1>Title</h1><section><p>{FIRST}<h2 class="sub-header">Yes.</h2></section>
        <section><p>one<p>two</section><div class=q><p>{SECOND}</div><p>End.</div><p>{NOISE}""",
    "link list": ARTICLE_HTML.replace("<ul>", f"<ul>{MENU_HTML}"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = f"<head><title>{NOISE}</title><script>a = '</p><p>{NOISE}'</script><style>p {{}}</style>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>no -->{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("box", ["<body>", "<body><div>"])
def test_window_sums_find_article_boundaries_on_flat_page(box):
    # Synthetic boilerplate notices.
    notices = "<p>Closed on Sundays<p>Prices may change<p>All rights reserved"
    assert (
        extract_page_text(f"{box}{notices}{ARTICLE_HTML}<p>Bye.{notices}")
        == f"{ARTICLE_TEXT} Bye."
    )


def test_keeps_short_lines_in_lists_and_article_elements():
    for page in (
        f"<p>{FIRST}<ul>{'<li>egg' * 9}</ul>",
        f"<article><p>{FIRST}{'<p>egg' * 9}",
    ):
        assert extract_page_text(page) == FIRST + " egg" * 9


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a&amp;lt;b\n\t&lt;i&gt; &#x1D11E;&eacute;&nbsp;</p>", "a&lt;b <i> 𝄞é"),
        (
            '<P title="a > b">un<B>broken</b>, <a href=/x/>link</a> 1 < 2',
            "unbroken, link 1 < 2",
        ),
        (f"<div class=x>{NOISE}</div><article><p>Short.</article>", "Short."),
        (f"<nav>{MENU_HTML}</nav><article></article><footer>{NOISE}</footer>", ""),
        ("plain text</div></div><p class='never closed", "plain text"),
        pytest.param("<div><b>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_handles_small_and_malformed_pages(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f'<article class="post category-social"><h2>Title</h2><p>{FIRST}',
            f"Title {FIRST}",
        ),
        (
            '<p>closed at <span class="share-price">$41</span> today',
            "closed at $41 today",
        ),
        (
            f'<article><p>{FIRST}<section id="related-work"><p>{SECOND}',
            f"{FIRST} {SECOND}",
        ),
        (f'<article><h2 id="social-policy">Policy</h2><p>{FIRST}', f"Policy {FIRST}"),
        (
            f"<article><h2><a href=/>Title</a></h2><p>{FIRST}<p><a href=/>End",
            f"Title {FIRST} End",
        ),
        (
            f"<div><h2><a href=/>Title</a></h2><p>{FIRST}<p><a href=/>End",
            f"Title {FIRST} End",
        ),
        (
            f"<div><h1>Title</h1><p>{FIRST}</div><article><p>Teaser only.",
            f"Title {FIRST}",
        ),
        (
            f"<div><p>{FIRST}<div class=ad>{NOISE}</div><p>{SECOND}</div>",
            f"{FIRST} {SECOND}",
        ),
        (f"<div class=a><p>{FIRST}</div><div class=b><p>{FIRST[::-1]}</div>", FIRST),
    ],
    ids="category span section heading links unmarked-links teaser inset tie".split(),
)
def test_class_id_and_link_heuristics_preserve_article_text(page, text):
    assert extract_page_text(page) == text


def reference_line_blocks(lengths: list[int], blocks: LineBlocks) -> list[int]:
    """Return the line indices between the surge and dive points, using a naive window scan."""
    regions, lines = [[]], range(len(lengths))
    for start in range(1 - blocks.window, len(lengths)):
        window_lines = [i for i in lines if start <= i < start + blocks.window]
        if total := sum(lengths[i] for i in window_lines):
            regions[-1].append((total, window_lines))
        else:
            regions.append([])
    best_region = max(regions, key=lambda windows: sum(total for total, _ in windows))
    surge = min(blocks.surge, max((total for total, _ in best_region), default=0))
    content_lines, in_content = [], False
    for total, window_lines in best_region:
        in_content = total >= surge or in_content and total >= blocks.dive
        content_lines += window_lines * in_content
    return (
        list(range(min(content_lines), max(content_lines) + 1)) if content_lines else []
    )


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 4, 9])), st.integers(1, 4), st.integers(0, 9)
)
@settings(deadline=None, max_examples=500)
def test_content_range_matches_reference(lengths, window, dive):
    blocks = LineBlocks(window, 9, dive)
    actual = range(len(lengths))[find_content_range(lengths, lengths, blocks)]
    assert list(actual) == reference_line_blocks(lengths, blocks)


def test_each_threshold_affects_boundaries_on_multi_container_page():
    # Synthetic boilerplate notices.
    before = "Open daily<p>Free parking<p>Est. 1990"
    after = "Top<p>Print<p>Legal"
    page = f"<div>{MENU_HTML}</div><div><p>{before}<p>{FIRST}<p>{after}</div><div class=x>{NOISE}</div>"
    assert extract_page_text(page) == f"Free parking Est. 1990 {FIRST} Top Print"
    assert extract_page_text(page, LineBlocks(window=1)) == FIRST
    assert extract_page_text(page, LineBlocks(dive=0)).endswith("Legal")
    assert extract_page_text(page, LineBlocks(surge=0, dive=0)).startswith("Open daily")
    assert NOISE in extract_page_text(page, LineBlocks(window=9))


def test_window_sums_find_sample_articles_without_semantic_tags_or_classes(medium_data):
    pages = (
        pq.read_table(f"{medium_data}/pages.parquet")["html"].drop_null().to_pylist()
    )
    stripped_pages = [
        re.sub(r"<(/?)(?:nav|article|footer|aside|div)\b[^>]*>", r"<\1div>", p)
        for p in pages
    ]
    assert sum(
        extract_page_text(a) == extract_page_text(b)
        for a, b in zip(pages, stripped_pages)
    ) >= 0.95 * len(pages)
    assert all(
        extract_page_text(page) != extract_page_text(page, LineBlocks(window=50))
        for page in pages
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, max_examples=500)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_preserves_edge_case_rows(table):
    long_text = generate_text(4, 100_000)
    rows = [(1, None, ""), (None, "", ""), (3, f"<p>{long_text}", long_text)]
    rows += [(4, ARTICLE_HTML, ARTICLE_TEXT)] * 2
    pages_df = table([(*row[:2], 7) for row in rows], "id long, html string, text int")
    assert_rows_equal(extract_main_text(pages_df), rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []
