"""Extract the main text of web pages with boosted trees over their DOM nodes.

The model scores each node independently on whether it contains main text. Decoding then selects the
most likely set of nodes under the constraint that dropping an element also drops its descendants.
"""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import DataError
from tallyfold.llm.boosting import BoostedTrees, fit_trees
from tallyfold.llm.corpus import split_batches
from tallyfold.llm.dom import Node, parse_page
from tallyfold.llm.dom_features import extract_node_features
from tallyfold.llm.page_layouts import generate_labelled_pages

_BATCH_BYTES = 1 << 20
_BLOCK_SEPARATOR = "\n\n"
_N_SYNTHETIC_PAGES = 1_800


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each full ``html`` page.

    Article blocks are joined in document order, separated by blank lines. Character references are
    decoded, and whitespace within a block is collapsed to a single space. Null or empty pages and
    pages without an article yield an empty string; malformed markup is parsed on a best-effort
    basis. Rows are processed without a shuffle, and duplicate rows and rows without an id are
    preserved. An existing ``text`` column is overwritten.

    Args:
        model: A model returned by ``fit_extractor``. Defaults to ``general_extractor()``.
    """
    model = model or general_extractor()

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"html": html})], "html", _BATCH_BYTES)
        texts = [
            text
            for batch in batches
            for text in predict_main_texts(batch[0].to_pylist(), model)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract("html"))


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 1_000, max_page_bytes: int = 200_000
) -> BoostedTrees:
    """Train an extraction model on ``html`` pages labelled with their main ``text``.

    Uses a hash-based sample of up to ``max_pages``, skipping pages larger than ``max_page_bytes``.
    """
    non_null_df = labelled_df.select("html", "text").dropna()
    candidates_df = non_null_df.filter(
        F.octet_length("html") <= max_page_bytes
    ).orderBy(F.xxhash64("html"))
    rows = candidates_df.limit(max_pages).collect()
    if not rows:
        raise DataError("there is no labelled page to learn from")
    return _fit_from_examples(rows)


@cache
def general_extractor() -> BoostedTrees:
    """Return the default model for unseen sites, trained on synthetic pages in a few seconds."""
    return _fit_from_examples(generate_labelled_pages(_N_SYNTHETIC_PAGES))


def predict_main_texts(html: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Return the predicted main text for each page in a batch."""
    pages = [parse_page(page) for page in html]
    split_indices = np.cumsum([len(nodes) for nodes in pages])[:-1]
    log_odds = np.split(model.log_odds(extract_node_features(pages)), split_indices)
    return [
        _BLOCK_SEPARATOR.join(
            node.text for node in decode(nodes, page_log_odds.tolist()) if node.text
        )
        for nodes, page_log_odds in zip(pages, log_odds)
    ]


def decode(nodes: Sequence[Node], log_odds: Sequence[float]) -> list[Node]:
    """Select the nodes that maximize total log-odds, requiring each node's ancestors as well.

    A bottom-up pass scores each node as its own log-odds plus its children's positive scores. A
    top-down pass then selects each node whose score is positive and whose parent is selected.
    """
    subtree_scores = list(log_odds)
    for index in range(len(nodes) - 1, 0, -1):
        if subtree_scores[index] > 0:
            subtree_scores[nodes[index].parent] += subtree_scores[index]
    selected = [True] * len(nodes)
    for index, node in enumerate(nodes):
        selected[index] = subtree_scores[index] > 0 and selected[node.parent]
    return [node for node, is_selected in zip(nodes, selected) if is_selected]


def _fit_from_examples(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    pages, labels = [], []
    for html, text in examples:
        nodes, blocks = parse_page(html), set(text.split(_BLOCK_SEPARATOR)) - {""}
        has_main_text = [node.text in blocks for node in nodes]
        for index in range(len(nodes) - 1, 0, -1):
            has_main_text[nodes[index].parent] |= has_main_text[index]
        pages.append(nodes)
        labels += has_main_text
    return fit_trees(extract_node_features(pages), np.array(labels, float))
