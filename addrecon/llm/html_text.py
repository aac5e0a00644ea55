"""Main-text extraction from web pages, using a conditional random field (CRF) over leaf blocks.

Each block (``dom``) gets features from its ancestors and the shape of its text (``page_features``).
The CRF (``crf``) labels all blocks of a page jointly, so a short line stays with the surrounding
article. The model is trained on the driver, on a bounded number of pages. Extraction is map-only
and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from addrecon.llm.arrays import TextArray
from addrecon.llm.crf import ChainModel, Features, fit_chain_model
from addrecon.llm.dom import BOILERPLATE_TAGS, parse_leaf_blocks
from addrecon.llm.page_features import compute_extents, extract_page_features
from addrecon.llm.page_layouts import generate_synthetic_pages
from addrecon.llm.runtime import map_texts, to_valid_utf8
from addrecon.llm.training import deterministic_rand, sample

#: Maximum number of labelled pages used for training.
MAX_TRAINING_PAGES = 300

#: Number of synthetic pages added to the training set.
NUM_SYNTHETIC_PAGES = 1500


def sample_training_pages(
    pages: DataFrame, limit: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Return a deterministic sample of the pages."""
    return sample(pages, deterministic_rand("html"), limit, pages.count())


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the ``html`` and main ``text`` of pages whose markup identifies it unambiguously.

    Such pages have exactly one ``<article>``, containing no element with a class, an anchor, or a
    boilerplate or form tag. This heuristic is a substitute for manual labelling.
    """
    labelled_df = pages.select(
        "html", _map_pages(_extract_text_by_markup).alias("text")
    )
    return labelled_df.filter("text <> ''")


def fit_extractor(
    labelled_df: DataFrame,
    limit: int = MAX_TRAINING_PAGES,
    layouts: int = NUM_SYNTHETIC_PAGES,
) -> ChainModel:
    """Train on at most ``limit`` rows of ``html`` and its main ``text`` (one block per line).

    Rows with a null in either column are ignored. ``layouts`` synthetic pages are added, so that
    the model covers common markup missing from the input and can be trained even on empty input.
    """
    rows = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(deterministic_rand("html"), "text")
        .take(limit)
    )
    pages = [*rows, *generate_synthetic_pages(layouts)]
    return fit_chain_model(_build_labelled_sequence(html, text) for html, text in pages)


def extract_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the main blocks of the full ``html``, one per line in page order.

    Character references are decoded, and whitespace or ``<br>`` within a block collapses to one
    space. A null or empty page, or one without main text, yields an empty string. Malformed markup
    is parsed on a best-effort basis. All rows and columns are preserved, except that an existing
    ``text`` column is overwritten.
    """

    def extract_main_text(html: str) -> str:
        blocks = parse_leaf_blocks(html)
        labels = model.decode(extract_page_features(blocks))
        return "\n".join(block.text for block in compress(blocks, labels))

    return pages.withColumn("text", _map_pages(extract_main_text))


def _map_pages(func: Callable[[str], str]) -> Column:
    def map_batch(pages: TextArray) -> pa.Array:
        return pa.array(
            [func(html.decode()) for html in pages.to_arrow().to_pylist()], pa.string()
        )

    return map_texts(map_batch, "string", to_valid_utf8("html"))


def _extract_text_by_markup(html: str) -> str:
    blocks = parse_leaf_blocks(html)
    extents = compute_extents(blocks)
    articles = [element for element in extents if element.tag == "article"]
    if len(articles) != 1 or articles[0].is_margin:
        return ""
    article_elements = set(articles)
    for element in extents:
        if element.parent in article_elements:
            if (
                element.classes
                or element.anchor
                or element.tag in (*BOILERPLATE_TAGS, "form")
            ):
                return ""
            article_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )


def _build_labelled_sequence(html: str, text: str) -> list[tuple[Features, int]]:
    blocks = parse_leaf_blocks(html)
    matcher = SequenceMatcher(None, [block.text for block in blocks], text.split("\n"))
    main_indices = {
        start + i
        for start, _, size in matcher.get_matching_blocks()
        for i in range(size)
    }
    return [
        (features, int(i in main_indices))
        for i, features in enumerate(extract_page_features(blocks))
    ]
