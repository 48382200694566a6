"""Extract main text from web pages by scoring DOM nodes with boosted trees and selecting the best subtree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.llm.boosting import BoostedTrees, fit_boosted_trees
from hangarlake.llm.corpus import map_text_blocks, valid_text
from hangarlake.llm.dom import Page, parse_page
from hangarlake.llm.dom_features import Forest
from hangarlake.llm.page_layouts import generate_labelled_layouts
from hangarlake.llm.sampling import draw_sample
from hangarlake.operators.partitioning import repartition_if_small


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 200,
    sample_page_bytes: int = 200_000,
    n_layouts: int = 600,
) -> BoostedTrees:
    """Train a classifier that predicts which DOM nodes contain main text.

    The model is fitted on a deterministic sample of up to ``sample_pages`` pages, each no larger than
    ``sample_page_bytes``. A page provides labels if its main text is marked with ``data-main-text``
    attributes, or if it has a single plain ``<article>``. The sample is augmented with ``n_layouts``
    synthetic pages to cover comments, sidebars and classless markup that it may lack. These are also
    enough to train on when the table has no usable pages.
    """
    eligible = pages.select("page_id", valid_text("html")).filter(
        F.octet_length("html").between(1, sample_page_bytes)
    )
    sample = [
        row.html for row in draw_sample(eligible, sample_pages, pages.count()).collect()
    ]
    forest = Forest(
        [parse_page(html) for html in (*sample, *generate_labelled_layouts(n_layouts))]
    )
    labels, is_reliable = forest.labels()
    return fit_boosted_trees(forest.features()[:, is_reliable], labels[is_reliable])


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's full ``html``, without a shuffle.

    The text contains the selected blocks in document order, one per line, with character references
    decoded and whitespace collapsed to single spaces. It is empty if the page is null, empty or has no
    article. Malformed HTML is parsed on a best-effort basis. Every input row produces one output row,
    including duplicates and rows with a null id or URL. Other columns are ignored.
    """

    def extract(block: pa.RecordBatch) -> dict:
        parsed = [parse_page(html) for html in block["html"].to_pylist()]
        forest = Forest(parsed)
        log_odds = np.split(model.log_odds(forest.features()), forest.offsets[1:-1])
        masks = map(choose_nodes, parsed, log_odds)
        lines = (
            [text for text, keep in zip(page.texts, mask) if keep and text]
            for page, mask in zip(parsed, masks)
        )
        return {
            "page_id": block["page_id"],
            "url": block["url"],
            "text": [*map("\n".join, lines)],
        }

    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), valid_text("html")
    )
    return map_text_blocks(
        repartition_if_small(rows, "page_id"),
        extract,
        "page_id bigint, url string, text string",
        column="html",
    )


def choose_nodes(page: Page, log_odds: np.ndarray) -> list[bool]:
    """Return a mask for the most likely node selection that satisfies the tree constraints.

    A selected node requires its parent, and a selected element requires at least one child. A bottom-up
    pass computes the maximum gain from selecting each subtree, then a top-down pass selects the nodes.
    """
    gain, parents = log_odds.tolist(), page.parents
    best_child = [None] * len(gain)
    for node in reversed(range(len(gain))):
        if not page.texts[node]:
            gain[node] += (
                -np.inf if best_child[node] is None else min(gain[best_child[node]], 0)
            )
        if node:
            parent = parents[node]
            gain[parent] += max(gain[node], 0)
            if best_child[parent] is None or gain[node] >= gain[best_child[parent]]:
                best_child[parent] = node
    selected = [gain[0] > 0]
    for node, parent in enumerate(parents[1:], 1):
        selected.append(
            selected[parent] and (gain[node] > 0 or best_child[parent] == node)
        )
    return selected
