"""Tests that extraction returns the full article without boilerplate. All pages are synthetic."""

import random

import numpy as np
import pytest

from gaugeline.llm.extraction import (
    extract_main_text,
    extract_page_text,
    smooth,
    two_means_threshold,
)
from tests.compare import assert_rows
from tests.llm.corpus import frame, generate_prose

_rng = random.Random(5)
FIRST, SECOND, CHATTER = (" ".join(generate_prose(_rng, 80).split()) for _ in range(3))
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>The end.</p>"
ARTICLE = f"A title\n{FIRST}\nShort.\n{SECOND}\nThe end."
LINKS = "<ul>" + '<li><a href="/x">Section name</a>' * 8 + "</ul>"
HEAD = '<head><title>Site</title><style>p{}</style><script>var end = "</p>";</script></head>'

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{CHATTER}</aside>",
    "named classes": f'<div class="cookie-notice">{CHATTER}</div><div>{BODY}</div><div id="readerComments">{CHATTER}',
    "no hints": f"<div>Our site</div><div>{LINKS}</div><div>Buy now</div><div>{BODY}</div><div>{LINKS}Imprint</div>",
    "no container": f"<div>Our site</div>{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now</table>",
    "wrapped in a form": f'<form><div class="has-sidebar"><main>{BODY}</main><aside>{CHATTER}</aside></div></form>',
    "furniture inside": f'<article>{BODY}<div class="ad">Buy</div><form><p>Mail</form><p hidden>Gone</article>',
    "teaser beside": f"<div>{BODY}</div>{LINKS}<article><h2>Read next</h2><p>Another story.</p></article>",
    "teaser as main part": f"<main><p>Another story.</p></main>{LINKS}<div>{BODY}</div>",
    "comments as articles": f'<article>{BODY}</article><div class="comments"><article>{CHATTER * 9}</article></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{HEAD}<body><!-- note -->{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t c<b>d</b> <a href=x>e</a> </p>",
            "a &lt; b! é cd e",
        ),
        (
            "<article><header><h1>T</h1></header><p><b>open<br><p>next</i></article>",
            "T\nopen\nnext",
        ),
        (f"<div>{CHATTER}</div><article><h1>T</h1><p>Hi.</p></article>", "T\nHi."),
        ("<![odd[ x ]]><p>1 < 2</p>", "1 < 2"),
        ("just text", "just text"),
        (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
        ("", ""),
    ],
)
def test_decodes_and_normalises_text_blocks(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize("outer", ["main", "div", "body"])
@pytest.mark.parametrize("part", ["section", "div"])
def test_preserves_text_split_unevenly_across_siblings(outer, part):
    sections = f"<{part}>{f'<p>{FIRST}</p>' * 8}</{part}><{part}><h2>More</h2>{f'<p>{SECOND}</p>' * 2}</{part}>"
    page = (
        f"{LINKS}<{outer}><h1>A title</h1>{sections}</{outer}>{LINKS}<div>Imprint</div>"
    )
    assert extract_page_text(page) == "\n".join(
        ["A title", *[FIRST] * 8, "More", SECOND, SECOND]
    )


def test_excludes_label_adjacent_to_long_paragraph():
    page = f"{LINKS}<div>Buy now</div><div><p>{FIRST}</p><p>{SECOND}</p></div><div>Imprint</div>"
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


def test_handles_oversized_and_invalid_character_references():
    assert (
        extract_page_text(f"&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;")
        == "\ufffdA\ufffd"
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + BODY * 3000) == "\n".join(
        [ARTICLE] * 3000
    )


def test_threshold_minimises_inertia_and_smoothing_preserves_constants():
    values = np.random.default_rng(0).exponential(size=40)
    inertia = {
        cutoff: sum(
            cluster.var() * len(cluster)
            for cluster in (values[values < cutoff], values[values >= cutoff])
        )
        for cutoff in np.sort(values)[1:]
    }
    assert two_means_threshold(values) == min(inertia, key=inertia.get)
    assert two_means_threshold(np.full(3, 2.0)) == 2
    assert np.allclose(smooth(np.full(2, 3.0)), 3)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, "<p>\U0001f321 a</p>", 5),
        (1, "<p>\U0001f321 a</p>", 5),
        (None, None, None),
    ]
    pages_df = frame(spark, rows, "page_id bigint, html string, text int")
    assert_rows(
        extract_main_text(pages_df).drop("html"),
        [(1, "\U0001f321 a", 3)] * 2 + [(None, "", 0)],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
