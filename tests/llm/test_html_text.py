"""Tests for separating main content from boilerplate, using valid and malformed synthetic HTML."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from addrecon.llm import html_text, queries
from addrecon.llm.crf import ChainModel, fit_chain_model, compute_marginals
from addrecon.llm.dom import parse_leaf_blocks
from addrecon.llm.html_text import extract_text, fit_extractor
from addrecon.llm.page_features import extract_page_features
from addrecon.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpora import generate_text, with_conflicting_columns

A, B, NOISE = (f"{generate_text(seed, 40)}." for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'

# Layouts not seen in training, with their expected main content blocks.
PAGE_CASES = {
    "landmarks": (
        f"""<header><h1>The Site</h1>{MENU_HTML}</header><div class="cookie-banner">{NOISE}</div>
        <main><article><header><h1>Title</h1></header><p>{A}<p>Yes.<aside>{NOISE}</aside>
        <h2>More</h2><ul><li>one<li>two</ul><p>{B}</article>
        <section id="comments"><article><p>{NOISE}</p></article></section></main>
        <footer><p>{NOISE}</p></footer>""",
        ["Title", A, "Yes.", "More", "one", "two", B],
    ),
    "class names": (
        f"""<body class="sidebar"><div id="topNav">{MENU_HTML}</div><div class="wrap has-sidebar">
        <div class="postBody"><h2>Title</h2><div>{A}</div><div class="ad_slot">{NOISE}</div>
        <p>{B}</p></div><div id="right-rail"><p>{NOISE}</p></div></div>
        <div class="comment-list"><p>{NOISE}</p></div><form><p>Sign up now.</p></form>""",
        ["Title", A, B],
    ),
    "misleading wrappers": (
        f"""<div class="content-sidebar-wrap"><main><article class="post comments-open">
        <p>{A}</p><p>{B}</p></article></main><div class="widget"><p>{NOISE}</p></div></div>""",
        [A, B],
    ),
    "a wrapper named for its sidebar": (
        f'<div class="content-sidebar-wrap"><article><p>{A}</p><p>{B}</p></article></div>',
        [A, B],
    ),
    "an article named for its buttons": (
        f'<nav>{MENU_HTML}</nav><article class="post share-enabled"><h1>Title</h1><p>{A}</article>',
        ["Title", A],
    ),
    "a blog in a widget": (
        f"""<div class="widget Blog"><div class="post-body"><p>{A}</p><p>{B}</p></div></div>
        <div class="widget Profile"><p>{NOISE}</p></div>""",
        [A, B],
    ),
    "sections named for their topics": (
        f"""<article><h1>Title</h1><p>{A}</p><section id="related-work"><h2>Before</h2><p>{B}</p>
        </section><section id="side-effects"><p>{A}</p></section></article>""",
        ["Title", A, "Before", B, A],
    ),
    "names in another language": (
        f"""<div class="inhalt"><h1>Title</h1><p>{A}</p><p>{B}</p></div>
        <div class="kommentare"><p>{NOISE}</p></div><div class="werbung">{NOISE}</div>""",
        ["Title", A, B],
    ),
    "such names beside the text": (
        f"""<div><h1>Title</h1><p>{A}</p><p>{B}</p>
        <div class="kommentare"><p>{NOISE}</p></div><div class="werbung">{NOISE}</div></div>""",
        ["Title", A, B],
    ),
    "more furniture than text": (
        f"""<header><h1>The Site</h1></header><div id="cookie-notice"><p>{NOISE}</p></div>
        <div id="content"><h1>Title</h1><p>Yes.</p><div class="ad">{NOISE}</div></div>
        <div class="comments">{f"<div class=comment><p>{NOISE}</p></div>" * 9}</div>""",
        ["Title", "Yes."],
    ),
    "comments in the article": (
        f"""<article><h1>Title</h1><p>{A}</p><p class="advertisement">{NOISE}</p><p>{B}</p>
        <section id="reader-comments"><h2>Replies</h2><p>{NOISE}</p></section></article>""",
        ["Title", A, B],
    ),
    "no names at all": (
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><p>{A}</p><p>{B}</p></div><div>&copy; 2020 Us</div>",
        ["Title", A, B],
    ),
    "a table": (
        f"<table><tr><td class=menu>{MENU_HTML}<td><p>{A}<p>{B}<tr><td class=footer>{NOISE}</table>",
        [A, B],
    ),
    "furniture alone": (f"<nav>{MENU_HTML}</nav><footer>{NOISE}</footer>", []),
    "cut off": (f"<nav>{MENU_HTML}</nav><article><p>{A}</p><p><b>{B}", [A, B]),
    "no markup": (A, [A]),
    "very long": ("<article>" + f"<div><p>{A}" * 5000, [A] * 5000),
    "empty": ("", []),
    "null": (None, []),
}

BLOCK_CASES = {
    "<p>a &amp;lt; &#x263A;&nbsp;\n b&eacute;</p>": ["a &lt; ☺ bé"],
    "<p>un<b>broken</b> line<br>break<p>next": ["unbroken line break", "next"],
    '<title>x</title><script>a = "</p>"</script><style>p {}</style><!-- y -->z': ["z"],
    "<div>before<p>inside</p>after</div>": ["before", "inside", "after"],
    '<p hidden>x<p>a<span style="display: none">y</span><button>z</button>b': ["ab"],
    "</div></p>a < b<![odd[ x ]]>": ["a < b"],
}


def pages(spark, sources):
    rows = [(index % 3 or None, None, source) for index, source in enumerate(sources)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    model = fit_extractor(
        spark.createDataFrame([(None, "x")], "html string, text string")
    )
    pages_df = with_conflicting_columns(
        pages(spark, [source for source, _ in PAGE_CASES.values()] * 2)
    )
    texts = [
        row.text
        for row in extract_text(pages_df.selectExpr("*", "1 AS text"), model).collect()
    ]
    assert texts[: len(PAGE_CASES)] == texts[len(PAGE_CASES) :]
    return dict(zip(PAGE_CASES, texts))


@pytest.mark.parametrize("layout", PAGE_CASES)
def test_extracts_main_text(extracted, layout):
    assert extracted[layout].splitlines() == PAGE_CASES[layout][1]


@pytest.mark.parametrize("source", BLOCK_CASES)
def test_parses_leaf_blocks(source):
    assert [block.text for block in parse_leaf_blocks(source)] == BLOCK_CASES[source]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = 2 * rng.normal(size=(2, 2))
    labellings = np.array(list(product((0, 1), repeat=6)))
    weights = np.exp(
        [
            row @ scores + sum(transitions[pair] for pair in pairwise(row))
            for row in labellings
        ]
    )
    weights /= weights.sum()
    model = ChainModel(dict(zip("abcdef", scores)), transitions.tolist())
    assert model.decode("abcdef") == labellings[weights.argmax()].tolist()

    chains = np.concatenate([scores, [3], scores])
    marginals, pair_counts = compute_marginals(
        chains, transitions, np.isin(np.arange(13), [0, 6, 7])
    )
    assert marginals[:6] == pytest.approx(weights @ labellings) and marginals[
        7:
    ] == pytest.approx(marginals[:6])
    assert pair_counts[0, 1] == pytest.approx(
        2 * weights @ (np.diff(labellings) == 1).sum(axis=1)
    )


def test_generalises_to_held_out_layouts_with_unseen_class_names():
    training_pages = generate_synthetic_pages(html_text.NUM_SYNTHETIC_PAGES)
    model = fit_chain_model(
        html_text._build_labelled_sequence(*page) for page in training_pages
    )
    labels, predictions = [], []
    for source, text in generate_synthetic_pages(300, seed=1, namings=["meaningless"]):
        labels += [
            label for _, label in html_text._build_labelled_sequence(source, text)
        ]
        predictions += model.decode(extract_page_features(parse_leaf_blocks(source)))
    true_positives = np.dot(labels, predictions)
    assert (
        true_positives / sum(predictions) > 0.9 and true_positives / sum(labels) > 0.85
    )


def test_training_labels_determine_extracted_text(spark):
    template = "<article><p>{}</p></article><aside>{}</aside>"
    labelled = [
        (
            template.format(generate_text(n, 30), generate_text(-n, 9)),
            generate_text(-n, 9),
        )
        for n in range(20)
    ]
    model = fit_extractor(
        spark.createDataFrame(labelled, "html string, text string"), layouts=0
    )
    assert extract_text(pages(spark, [template.format(A, B)]), model).first().text == B


def test_query_returns_every_article(spark, sample_dir):
    expected = []
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)
