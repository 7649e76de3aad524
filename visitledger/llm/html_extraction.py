"""Main text extraction from web pages using a graphical model over their DOM trees.

Each node is classified as boilerplate (``_CLUTTER``), an article wrapper (``_FRAME``) or content.
Pairwise potentials couple parent and child states, so a one-word paragraph inside the article is
kept, while a long reader comment is dropped with the rest of its section.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.llm.batches import iter_text_batches
from visitledger.llm.columns import empty_if_null
from visitledger.llm.dom import CLUTTER, HIDDEN, Node, parse_page
from visitledger.llm.dom_features import (
    BOILERPLATE_TAGS,
    N_EDGE_KINDS,
    N_FEATURES,
    PageBatch,
)
from visitledger.llm.sampling import sample_by_hash
from visitledger.llm.starter_pages import generate_starter_pages
from visitledger.llm.tree_model import TreeModel

_STATES = _CLUTTER, _FRAME, _CONTENT = range(3)
_BATCH_CHARS = 2_000_000


def train_extractor(
    pages: DataFrame,
    *,
    html_col: str = "html",
    label_col: str | None = None,
    max_pages: int = 150,
    max_page_chars: int = 200_000,
    n_starter_pages: int = 400,
) -> TreeModel:
    """Train the extractor on the starter pages plus up to ``max_pages`` sampled from ``pages``.

    ``label_col`` holds a page's main text, one block per line. If it is omitted, pages with exactly
    one ``article`` element are labelled with that element's text. Unlabelled pages and pages longer
    than ``max_page_chars`` are excluded.
    """
    label = (
        F.col(label_col)
        if label_col
        else F.when(F.contains(html_col, F.lit("<article")), "")
    )
    eligible = pages.select(
        F.make_valid_utf8(html_col).alias("html"), label.alias("label")
    ).filter(F.col("label").isNotNull() & (F.length("html") <= max_page_chars))
    sample = sample_by_hash(eligible, max_pages, "html").collect()

    examples = [
        (parse_page(html), text)
        for html, text in generate_starter_pages(n_starter_pages)
    ]
    for html, text in sample:
        nodes = parse_page(html)
        if label_col or (text := _extract_article_text(nodes)):
            examples.append((nodes, text))
    if not examples:
        raise ValueError("there is no labelled page to train on")

    batch = PageBatch([nodes for nodes, _ in examples])
    content_mask = np.concatenate(
        [_align_content_blocks(nodes, text) for nodes, text in examples]
    )
    n = len(_STATES)
    initial_model = TreeModel(np.zeros((N_FEATURES, n)), np.zeros((N_EDGE_KINDS, n, n)))
    return initial_model.fitted(
        batch.forest(), _assign_node_states(batch, content_mask)
    )


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    *,
    html_col: str = "html",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``text_col`` with each page's main text, one block per line.

    A block is included if its marginal probability of being content is at least ``threshold``.
    Character references are decoded, whitespace within a block is collapsed, and block order is
    preserved. A single ``br`` becomes a space, and two in a row end the block.

    Null, empty and contentless pages produce an empty string. Long, deeply nested and malformed
    pages are parsed in full. Rows are processed independently, including duplicates. An existing
    ``text_col`` is overwritten and other columns are preserved. Empty input produces an empty
    result.
    """

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        batches = iter_text_batches(htmls, _BATCH_CHARS)
        texts = (
            pa.array(_extract_batch_texts(batch, model, threshold), pa.string())
            for batch in batches
        )
        return pa.concat_arrays([pa.array([], pa.string()), *texts])

    return pages.withColumn(
        text_col, main_text_udf(F.make_valid_utf8(empty_if_null(html_col)))
    )


def _extract_batch_texts(
    htmls: Sequence[str], model: TreeModel, threshold: float
) -> list[str]:
    batch = PageBatch([parse_page(html) for html in htmls])
    content_indices = np.flatnonzero(
        model.marginals(batch.forest())[:, _CONTENT] >= threshold
    )
    blocks_by_page: list[list[str]] = [[] for _ in htmls]
    for node, page in zip(
        content_indices.tolist(), batch.page_of[content_indices].tolist()
    ):
        if batch.texts[node]:
            blocks_by_page[page].append(batch.texts[node])
    return ["\n".join(blocks) for blocks in blocks_by_page]


def _extract_article_text(nodes: list[Node]) -> str:
    """Return the ``article`` text without boilerplate, or "" unless the page has exactly one."""
    if sum(node.tag == "article" for node in nodes) != 1:
        return ""
    content_mask = [False]
    for node in nodes[1:]:
        has_boilerplate_hint = node.hints & (CLUTTER | HIDDEN) and node.tag != "header"
        is_boilerplate = has_boilerplate_hint or node.tag in BOILERPLATE_TAGS
        content_mask.append(
            node.tag == "article" or content_mask[node.parent] and not is_boilerplate
        )
    return "\n".join(
        node.text for node, keep in zip(nodes, content_mask) if keep and node.text
    )


def _align_content_blocks(nodes: list[Node], label_text: str) -> np.ndarray:
    """Return a mask of the nodes that match the lines of ``label_text``.

    Sequence alignment distinguishes a title from the same text repeated elsewhere on the page.
    """
    text_indices = [index for index, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in label_text.split("\n")]
    matcher = SequenceMatcher(
        None, [nodes[index].text for index in text_indices], lines
    )
    content_mask = np.zeros(len(nodes), bool)
    for start, _, length in matcher.get_matching_blocks():
        content_mask[text_indices[start : start + length]] = True
    return content_mask


def _assign_node_states(batch: PageBatch, content_mask: np.ndarray) -> np.ndarray:
    """Assign each node its target state for training.

    Nodes from the content blocks up to and including their lowest common ancestor are ``_CONTENT``.
    Higher ancestors are ``_FRAME``, and all other nodes are ``_CLUTTER``.
    """
    counts = batch.subtree_sums(content_mask)
    common_ancestors = (
        (counts > 0) & (counts == counts[batch.roots][batch.page_of]) & ~content_mask
    )
    is_frame = common_ancestors & ~batch.lowest(common_ancestors)
    return np.select([is_frame, counts > 0], [_FRAME, _CONTENT], _CLUTTER)
