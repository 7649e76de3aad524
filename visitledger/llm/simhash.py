"""SimHash near-duplicate removal using a grid index over per-segment bit counts.

A 64-bit fingerprint is split into segments, and the popcount of each is one coordinate of a point.
Flipping a bit moves the point by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance. Each point is replicated to all grid cells within half the distance
threshold, so any two points within the threshold share a cell, where their bits are compared.

Two-bit segments give 32 coordinates, which keeps cells to a handful of points even among tens of
billions. Wider segments need less replication but fill the cells much faster.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.columns import empty_if_null, row_key
from visitledger.llm.rows import select_one_per_key
from visitledger.operators.components import connected_components
from visitledger.operators.joins import join_lookup
from visitledger.sources.workspace import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def simhash_components(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint``, ``component_id``, ``kept`` and ``row_key``.

    Fingerprints within a Hamming distance of ``max_bits`` share an edge. ``component_id`` is the
    smallest id in the connected component, and that document is marked as kept.

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Null ids sort last. A hash breaks ties between different texts with the same id, and
    duplicate rows get the same result. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            row_key(id_col, text_col).alias("row_key"),
            simhash_fingerprint(text_col, shingle_words).alias("node"),
        ),
        "fingerprints",
    )
    sort_key = F.struct(F.col("id").isNull().alias("lacks_id"), "id", "row_key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")),
        "distinct-prints",
    )
    components = connected_components(
        find_near_duplicate_edges(nodes.select("node"), max_bits, segment_bits)
    )

    connected_nodes = materialize(nodes.join(components, "node"), "linked-prints")
    representatives = connected_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_representatives = join_lookup(
        connected_nodes, representatives, ["component"], "inner"
    ).select("node", "leader")
    resolved_nodes = nodes.join(node_representatives, "node", "left").select(
        "node", F.coalesce("leader", "first").alias("leader")
    )
    return join_lookup(fingerprints, resolved_nodes, ["node"], "inner").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
        (F.col("row_key") == F.col("leader.row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``."""
    components = simhash_components(docs, id_col=id_col, text_col=text_col, **options)
    return select_one_per_key(
        docs, components.filter("kept").select("row_key"), id_col, text_col
    )


def simhash_fingerprint(text_col: str, shingle_words: int) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return simhash(empty_if_null(text_col).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_bits: int, segment_bits: int = 2
) -> DataFrame:
    """Return edges that connect distinct fingerprints just as all pairs within ``max_bits`` do."""
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segment_bits must be 2, 4, 8 or 16")
    grid = _FingerprintGrid(max_bits, segment_bits)
    return (
        fingerprints.mapInArrow(grid.register, "cell long, fingerprint long")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(grid.link, "one long, other long")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


@dataclass(frozen=True)
class _FingerprintGrid:
    max_bits: int
    segment_bits: int

    def register(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each fingerprint to every cell within half the distance threshold."""
        strides = np.int64(1) << np.arange(0, 64, self.segment_bits)
        offsets = self._moves()
        for batch in batches:
            fingerprints = batch.column(0).to_numpy()
            points = self._embed(fingerprints)
            base_cells = points @ strides
            for offset in offsets:
                axes = np.flatnonzero(offset)
                shifted = points[:, axes] + offset[axes]
                in_bounds = ((shifted >= 0) & (shifted <= self.segment_bits)).all(
                    axis=1
                )
                yield pa.record_batch(
                    {
                        "cell": base_cells[in_bounds] + offset @ strides,
                        "fingerprint": fingerprints[in_bounds],
                    }
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the near-duplicate pairs in a partition sorted by cell."""
        parents: dict[int, int] = {}
        cells = fingerprints = np.empty(0, np.int64)
        for batch in batches:
            in_last_cell = cells == cells[-1:]
            cells = np.concatenate([cells[in_last_cell], batch["cell"].to_numpy()])
            fingerprints = np.concatenate(
                [fingerprints[in_last_cell], batch["fingerprint"].to_numpy()]
            )
            if edges := [
                pair
                for pair in self._close(cells, fingerprints)
                if _union_sets(parents, *pair)
            ]:
                yield pa.record_batch(
                    list(np.array(edges, np.int64).T), names=["one", "other"]
                )

    def _close(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        indices = np.arange(len(cells))
        for offset in range(1, len(cells)):
            indices = indices[indices + offset < len(cells)]
            indices = indices[cells[indices] == cells[indices + offset]]
            if not indices.size:
                return
            left = fingerprints[indices]
            right = fingerprints[indices + offset]
            is_candidate = (
                np.abs(self._embed(left) - self._embed(right)).sum(axis=1)
                <= self.max_bits
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= self.max_bits
            yield from zip(left[is_match].tolist(), right[is_match].tolist())

    def _embed(self, fingerprints: np.ndarray) -> np.ndarray:
        segments = fingerprints[:, None] >> np.arange(0, 64, self.segment_bits)
        return np.bitwise_count(segments & (1 << self.segment_bits) - 1).astype(np.int8)

    def _moves(self) -> np.ndarray:
        """Return all offsets with a Manhattan norm of at most ``ceil(max_bits / 2)``."""
        axes = range(64 // self.segment_bits)
        steps = [None, *((axis, sign) for axis in axes for sign in (1, -1))]
        step_counts = map(
            Counter, combinations_with_replacement(steps, (self.max_bits + 1) // 2)
        )
        return np.unique(
            [[counts[a, 1] - counts[a, -1] for a in axes] for counts in step_counts],
            axis=0,
        )


def _union_sets(parents: dict[int, int], left: int, right: int) -> bool:
    """Merge the union-find sets of two fingerprints and return whether they were disjoint."""
    roots = []
    for node in (left, right):
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        roots.append(node)
    if roots[0] == roots[1]:
        return False
    parents[max(roots)] = min(roots)
    return True
