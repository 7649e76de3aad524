"""Vectorized extraction of language-independent DOM node features for batches of pages."""

from collections.abc import Sequence

import numpy as np

from visitledger.llm.dom import ARTICLE, CLUTTER, HIDDEN, ROOT, TEXT, Node
from visitledger.llm.tree_model import Forest

BOILERPLATE_TAGS = frozenset(
    "nav aside footer form button label select textarea dialog menu".split()
)

# Tags with the same role share a group id. Unlisted tags default to group 0, like ``div``.
_TAG_GROUPS = (
    "div",
    TEXT,
    "p pre blockquote",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd caption figcaption",
    "ul ol dl figure",
    "table thead tbody tr td th",
    "header",
    "article",
    "main",
    " ".join(sorted(BOILERPLATE_TAGS)),
    ROOT,
)
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_LEAF = _TAG_TO_GROUP[TEXT]
_HEADLINE = _TAG_TO_GROUP["h1"]
_FURNITURE = _TAG_TO_GROUP["nav"]
_TEXT_CONTAINER_GROUPS = [_TAG_TO_GROUP[tag] for tag in ("p", "h1", "h2", "li")]

# Each node has one value per categorical feature. An edge's kind depends on its child node: a text
# block, a text element (such as a paragraph) or a structural container.
_ASPECTS, _VALUES = 10, 40
N_FEATURES, N_EDGE_KINDS = _ASPECTS * _VALUES, 3


class PageBatch:
    """The DOM nodes of several pages, flattened into parallel arrays."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        node_counts = [len(nodes) for nodes in pages]
        parents, depths, tags, hints, self.texts, links = zip(
            *(n for page in pages for n in page)
        )
        self.roots = np.cumsum([0, *node_counts[:-1]])
        self.page_of = np.repeat(np.arange(len(pages)), node_counts)
        self.parents = np.where(
            np.array(depths) > 0, self.roots[self.page_of] + parents, -1
        )
        depth_order = np.argsort(depths, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(depths)))[1:-1]
        self._groups = np.array([_TAG_TO_GROUP.get(tag, 0) for tag in tags])
        self._hints = np.array(hints)
        self._links = np.array(links)
        self._lengths = np.fromiter(map(len, self.texts), np.int64)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for nodes in self.levels:
            sums[nodes] += sums[self.parents[nodes]]
        return sums

    def lowest(self, path_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in ``path_mask`` that have no child in it."""
        is_deepest = path_mask.copy()
        is_deepest[self.parents[path_mask & (self.parents >= 0)]] = False
        return is_deepest

    def forest(self) -> Forest:
        groups = self._groups
        hints = np.minimum(self._hints, HIDDEN)
        edge_kinds = np.select(
            [groups == _LEAF, np.isin(groups, _TEXT_CONTAINER_GROUPS)], [0, 1], 2
        )
        lengths = self.subtree_sums(self._lengths)
        link_density = self.subtree_sums(self._links) / np.maximum(lengths, 1)
        is_boilerplate = (groups == _FURNITURE) | (hints & (CLUTTER | HIDDEN) > 0)
        is_article_tag = np.isin(
            groups, [_TAG_TO_GROUP["article"], _TAG_TO_GROUP["main"]]
        )
        in_article = (
            self.path_sums(~is_boilerplate & (is_article_tag | (hints == ARTICLE))) > 0
        )

        # Find the most likely headline and the article body (the container with most non-link text).
        weights = 0.005 ** np.minimum(self.path_sums(is_boilerplate), 9) * np.where(
            in_article, 5, 1
        )
        is_headline = self._best(
            (groups == _HEADLINE) * lengths * (1.01 - link_density) * weights
        )
        has_headline = self.subtree_sums(is_headline) > 0
        text_scores = self._own_text(
            edge_kinds, (self._lengths - self._links) * weights
        )
        is_body = self._best(text_scores * np.where(has_headline, 3, 1))
        has_body = self.subtree_sums(is_body) > 0
        body_headline_codes = 2 * (has_body.astype(int) + is_body) + has_headline
        is_lowest_common_ancestor = self.lowest(has_body & has_headline)

        regions = self._after(is_headline) + 2 * (
            self._after(is_body) & (self.path_sums(is_body) == 0)
        )
        page_has_article = (self.subtree_sums(in_article) > 0)[self.roots][self.page_of]
        n_blocks = self.subtree_sums(groups == _LEAF)
        in_boilerplate = self.path_sums(is_boilerplate & ~has_body & ~has_headline) > 0
        feature_columns = [
            groups,
            2 * groups + has_body,
            4 * hints + 2 * has_body + has_headline,
            3 * np.digitize(link_density, [0.01, 0.3, 0.6, 0.9]) + edge_kinds,
            3 * np.digitize(lengths, [1, 25, 80, 250, 1000]) + edge_kinds,
            2 * body_headline_codes + is_lowest_common_ancestor,
            3 * regions + edge_kinds,
            3 * in_boilerplate + edge_kinds,
            3 * (2 * page_has_article + in_article + 4 * (has_body | has_headline))
            + edge_kinds,
            np.where(
                edge_kinds == 2,
                1 + np.digitize(n_blocks, [1, 2, 4, 8]) + 5 * has_body,
                0,
            ),
        ]
        features = np.column_stack(feature_columns) + _VALUES * np.arange(_ASPECTS)
        return Forest(self.parents, self.levels, features, edge_kinds)

    def _own_text(self, edge_kinds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum ``lengths`` over each container's direct text and paragraphs, not its subcontainers."""
        sums = lengths.copy()
        for nodes in reversed(self.levels):
            text_nodes = nodes[edge_kinds[nodes] < 2]
            np.add.at(sums, self.parents[text_nodes], sums[text_nodes])
        return sums * (edge_kinds == 2)

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first highest-scoring node, if its score is positive."""
        is_max = (scores > 0) & (
            scores == np.maximum.reduceat(scores, self.roots)[self.page_of]
        )
        return is_max & (self._count_so_far(is_max) == 1)

    def _after(self, mask: np.ndarray) -> np.ndarray:
        return self._count_so_far(mask) > 0

    def _count_so_far(self, mask: np.ndarray) -> np.ndarray:
        running_count = np.cumsum(mask)
        return running_count - (running_count - mask)[self.roots][self.page_of]
