"""Tests for main-text extraction, using synthetic HTML pages."""

import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html.blocks import extract_leaf_blocks
from tallyhouse.llm.html.examples import generate_synthetic_pages
from tallyhouse.llm.html.extraction import (
    extract_main_text,
    fit_labeller,
    extract_main_text_batch,
)
from tallyhouse.llm.html.lstm import BiLSTM
from tallyhouse.llm.tables import PAGES
from tests.llm.plain import argmax_abs, slope
from tests.support import assert_rows, create_df, get_physical_plan

HEADLINE = "The harbour reopens"
FIRST_PARAGRAPH = "After a winter of repairs the old harbour took in its first boats on Monday morning."
SECOND_PARAGRAPH = "Fishers had waited for months, and many of them had sailed from the next town meanwhile."
ASIDE = "I went there last week and it looked far from finished, whatever the council may say."
MENU = '<ul><li><a href="/">Home</a><li><a href="/w">World</a><li><a href="/s">Sport</a></ul>'
TEASER = '<article><h3><a href="/x">More boats due</a></h3><p>The ferry returns in May.</article>'
STORY = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MANY_CLASS_NAMES = " ".join(
    f"u{first}{second}" for first in "abcdefghij" for second in "vwxyz"
)
MANY_CLASSES_HTML = (
    f'<div class="{MANY_CLASS_NAMES}"><div class="text"><p>{ASIDE}</p></div></div>'
)

FRAGMENTS = [*"<>/!='\" a&", "<p>", "</p>", "<li>", "<div", "<!--", "<script>"]
FRAGMENTS += ["<svg>", "<b hidden>", "<b class=ad>", "<b>", "</b>"]

LAYOUTS = {
    "semantic tags": f"""<body><header><h1>Coast Daily</h1></header><nav>{MENU}</nav><main>
        <article><header><h1>{HEADLINE}</h1></header><p>{FIRST_PARAGRAPH}<aside><p>{ASIDE}</aside>
        <p>{SECOND_PARAGRAPH}</p></article><section id=comments><article><p>{ASIDE}</article></section>
        </main><form><label>Your email</label></form><footer>{ASIDE}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieBanner"><p>{ASIDE}</div>
        <div class="top-menu">{MENU}</div><div class="entry-content"><h1>{HEADLINE}</h1>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{ASIDE}</div><p>{SECOND_PARAGRAPH}</p></div>
        <ol class="commentlist"><li><div class="content"><p>{ASIDE}</p></div></ol>
        <div class="site-footer">{ASIDE}</div>""",
    "bare divs": f"""<body><div>{MENU}</div><div class="x7">{STORY}</div>
        <div><h3>Most read</h3>{MENU}</div><div>&copy; 2021 Coast Daily</div>""",
    "a table": f"<body><table><tr><td>{MENU}<td><div>{STORY}</div></table><div>&copy; 2021</div>",
    "a form round it all": f"<body><form><div>{MENU}</div><div>{STORY}</div><footer>{ASIDE}",
    "names of the layout": f"""<body><nav>{MENU}</nav><div class="layout sidebar-right">
        <div class="story comments-open">{STORY}</div><aside>{ASIDE}</aside></div>""",
    "wrapped paragraphs": f"""<body><div>{MENU}</div><div><h1>{HEADLINE}</h1>
        <div><div><p>{FIRST_PARAGRAPH}</div></div><div><div><p>{SECOND_PARAGRAPH}</div></div></div><div>&copy; 2021""",
    "teasers": f"<body><div id=main>{STORY}</div><div>{TEASER * 2}</div>",
    "nothing else": STORY,
    "a lead in the article's header": f"""<body><header><p>{ASIDE}</p></header><nav>{MENU}</nav>
        <article><header><h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p></header><p>{SECOND_PARAGRAPH}</article>""",
    "fifty words in a class": f"""<body><nav>{MENU}</nav><article>{STORY}</article>
        <div id="comments">{MANY_CLASSES_HTML}</div><aside>{MANY_CLASSES_HTML}</aside>""",
}

# Maps HTML inserted between an article's two paragraphs to the lines it should add to the output.
INSERTS = {
    **{
        f'<section id="{name}"><h2>{title}</h2><p>{ASIDE}</p></section>': [title, ASIDE]
        for title in ("Side effects", "Related work", "Discussion")
        for name in [title.lower().replace(" ", "-")]
    },
    f'<section id="comments"><h2>Comments</h2><p>{ASIDE}</p></section>': [],
    f'<section id="related"><h3>Read more</h3>{MENU}</section>': [],
    f'<span class="ad">{ASIDE}</span>': [],
    f'<ins class="advert">{ASIDE}</ins>': [],
    f"<span hidden><span>Not</span> {ASIDE}</span>": [],
    '<p>Boats are <span class="ad">Buy now!</span> back at last.</p>': [
        "Boats are back at last."
    ],
    "<script src=/js/>track(1);</script>": [],
    f"<form action=/><p>{ASIDE}</p></form>": [],
    "<p>Each <svg><path/></svg> boat <math><mi>x</mi></math> is <x-tip>safe</x-tip> now.</p>": [
        "Each boat x is safe now."
    ],
}


@pytest.fixture(scope="module")
def labeller(spark):
    """Fit a labeller on an empty table, so that it trains only on synthetic layouts."""
    return fit_labeller(create_df(spark, PAGES, []))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;amp;\n\t b&nbsp;&#x41;<b>c</b> <p>d<br>e",
            ["a &amp; b Ac", "d", "e"],
        ),
        ('<title>t</title><script>x="</p><p>y"</SCRIPT ><style>p{}</style>z', ["z"]),
        ('<!-- <p>no --><div title="a>b">1 < 2</i></table></div><!-- open', ["1 < 2"]),
        (
            '<p hidden>a<div style="display: none"><p>b</div><p class="not hidden">c',
            ["c"],
        ),
        ("<svg><text>a</text><path/></svg>b<a href='cut off", ["b"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
    ],
    ids=range(6),
)
def test_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        text == text.strip() != ""
        for text, _, _ in extract_leaf_blocks("".join(fragments))
    )


def test_lstm_is_bidirectional_isolates_pages_and_passes_gradient_check():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1])
    initial_weights = BiLSTM.initial(3, 4, rng).weights
    network = BiLSTM(
        {name: value.astype(float) for name, value in initial_weights.items()}
    )
    inputs = rng.normal(size=(8, 3))
    logit_grads = rng.normal(size=8)
    forward_pass = network.read(inputs, lengths)
    assert forward_pass.logits[2:7] == pytest.approx(
        network.read(inputs[2:7], np.array([5])).logits
    )
    _, jacobian_row = forward_pass.gradients(np.eye(8)[4])
    assert jacobian_row.any(axis=1).tolist() == [False] * 2 + [True] * 5 + [False]

    def compute_loss() -> float:
        return network.read(inputs, lengths).logits @ logit_grads

    weight_grads, input_grads = forward_pass.gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *zip(network.weights.values(), weight_grads.values()),
    ]:
        index = argmax_abs(gradient)
        assert gradient[index] == pytest.approx(
            slope(compute_loss, values, index, 1e-5)
        )


def test_accuracy_on_held_out_layouts(labeller):
    pages, labels = zip(*generate_synthetic_pages(300, seed=99))
    assert np.mean(labeller.is_main(pages).values == np.concatenate(labels)) > 0.99


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], labeller) == [
        f"{HEADLINE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("insert", INSERTS, ids=lambda insert: insert[:26])
def test_keeps_content_and_drops_boilerplate_within_article(labeller, insert):
    article = (
        f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p>{insert}<p>{SECOND_PARAGRAPH}</p>"
    )
    page = f"<body><nav>{MENU}</nav><article>{article}</article><footer>&copy; 2021</footer>"
    assert extract_main_text_batch([page], labeller) == [
        "\n".join([HEADLINE, FIRST_PARAGRAPH, *INSERTS[insert], SECOND_PARAGRAPH])
    ]


def test_handles_edge_case_rows_and_empty_input(spark, labeller):
    long_html = f"<nav>{MENU}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article><footer>{ASIDE}"
    nested_html = "<div>" * 20_000 + f"<article><p>{FIRST_PARAGRAPH}"
    pages = [
        (None, ""),
        ("", ""),
        ("<html>", ""),
        (long_html, "\n".join([FIRST_PARAGRAPH] * 5000)),
    ]
    pages += [(nested_html, FIRST_PARAGRAPH)] * 2
    df = create_df(spark, "html string, text int", [(html, 7) for html, _ in pages])
    assert_rows(extract_main_text(df, labeller), pages)
    assert extract_main_text(create_df(spark, PAGES, []), labeller).collect() == []


def test_job_extracts_each_article_without_a_shuffle(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        parts = re.split("</?(?:h1|p|br)>", article)
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.main_text(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows(result_df, expected)
