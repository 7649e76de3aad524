"""Tests for HTML main-text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, to_multiset, generate_text
from visitledger.llm.dom import parse_page
from visitledger.llm.html_extraction import extract_main_text, train_extractor
from visitledger.llm.starter_pages import generate_starter_pages
from visitledger.llm.tree_model import Forest, TreeModel

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
NOISE = generate_text(3, 50)

PAGES = {
    f"""<html><head><title>T</title><style>p{{}}</style><script>x="</p>"</script></head><body>
    <header><h1><a href="/">Site</a></h1></header><nav><a href="/a">Home</a></nav>
    <div id="cookie-bar"><p>{NOISE}</p></div>
    <main><article><header><h1>Fish &amp; chips</h1></header>
    <p>{ONE}<p>Yes.<div class="ad-slot">{NOISE}</div><ul><li>caf&eacute;<li><b>b</b>old &#65;</ul>
    <p>one<br>two\n\t three</p></article><section id="comments"><article><p>{NOISE} {NOISE} {NOISE}
    </p></article></section></main><aside><p>{NOISE}</aside><form><label>Mail</label></form>
    <footer>{NOISE}</footer>""": f"Fish & chips\n{ONE}\nYes.\ncafé\nbold A\none two three",
    f"""<div><div><a href="/">A</a> <a href="/b">B</a></div><div><h1>Title</h1><p>{ONE}</p>
    <h2>More</h2><p>{TWO}</p></div><div><h3>Links</h3><a href="/c">{generate_text(4, 9)}</a></div>
    <div>© Acme</div></div>""": f"Title\n{ONE}\nMore\n{TWO}",
    f"""<table><tr><td><a href="/">A</a><br><a href="/b">B</a><td><h1>Old</h1>{ONE}<br><br>{TWO}
    <tr><td class="footer">{NOISE}</table>""": f"Old\n{ONE}\n{TWO}",
    f'<div class="ad">{NOISE}</div><article><h1>Hi</h1><p>Short.</p></article>': "Hi\nShort.",
    '<nav><a href="/">Home</a></nav><footer>Contact</footer>': "",
}


def make_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_pages_df(spark, []))


def texts(spark, model, html_pages):
    return [
        row.text
        for row in sorted(
            extract_main_text(make_pages_df(spark, html_pages), model).collect()
        )
    ]


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(7)
    parents = np.array([-1, 0, 0, 1, 1, -1])
    edge_types = np.array([0, 1, 0, 1, 1, 0])
    forest = Forest(
        parents, [np.array([1, 2]), np.array([3, 4])], np.arange(6)[:, None], edge_types
    )
    tree_model = TreeModel(rng.normal(size=(6, 3)), rng.normal(size=(2, 3, 3)))
    totals = np.zeros((6, 3))
    children = np.flatnonzero(parents >= 0)
    for states in map(np.array, product(range(3), repeat=6)):
        edge_scores = tree_model.edge_weights[
            edge_types[children], states[parents[children]], states[children]
        ]
        totals[range(6), states] += np.exp(
            tree_model.node_weights[range(6), states].sum() + edge_scores.sum()
        )
    assert tree_model.marginals(forest) == pytest.approx(
        totals / totals.sum(axis=1, keepdims=True)
    )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert texts(spark, model, PAGES) == list(PAGES.values())


def test_word_precision_and_recall_on_held_out_pages(spark, model):
    html_pages, labels = zip(*generate_starter_pages(300, seed=1))
    actual, expected = (
        to_multiset(
            (n, word) for n, text in enumerate(page_texts) for word in text.split()
        )
        for page_texts in (texts(spark, model, html_pages), labels)
    )
    assert (actual & expected).total() / max(actual.total(), expected.total()) > 0.95


def test_training_labels_override_markup_cues(spark):
    def make_page(n):
        return f"<article><p>{generate_text(n, 50)}</p></article><aside><p>{generate_text(-n - 99, 9)}</p></aside>"

    labelled_rows = [(make_page(n), generate_text(-n - 99, 9)) for n in range(20)] + [
        (None, "x"),
        ("<p>y", None),
    ]
    train_df = spark.createDataFrame(
        labelled_rows, "html string, main string"
    ).coalesce(1)
    custom_model = train_extractor(train_df, label_col="main", n_starter_pages=0)
    assert texts(spark, custom_model, [make_page(50)]) == [generate_text(-149, 9)]


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<![bogus[ x ]]></div><!-- c -->", ""),
        (f"<article><p>{LONG_TEXT}", LONG_TEXT),
        (f"<article><p>{ONE}&#{'1' * 5000};", f"{ONE}\ufffd"),
        ("<article>" + "<p>word" * 20_000, "\n".join(["word"] * 20_000)),
        ("<div>" * 3000 + f"<article><h1>Deep</h1><p>{ONE}", f"Deep\n{ONE}"),
    ]
    pages = make_pages_df(spark, [html for html, _ in cases]).withColumn(
        "text", F.lit("replaced")
    )
    assert to_multiset(extract_main_text(pages, model), "html", "text") == to_multiset(
        cases
    )
    assert texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ('<p>a <span style="DISPLAY: none">x <span>y</span> z</span> b</p>', ["a b"]),
        ("<p>a <b hidden>never closed<p>b</p>", ["a", "b"]),
        ("<p>a <noscript><noscript>x</noscript> b</p>", ["a b"]),
        ("<p>a <img hidden> <input hidden> b</p>", ["a b"]),
        ("<p>a <svg><svg></svg><text>x</text></svg> <svg/> b</p>", ["a b"]),
    ],
)
def test_excludes_hidden_text_from_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks
