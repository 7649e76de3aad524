"""Exact deduplication by a tree merge of sorted digest runs.

Each text is reduced to a compact record, and each batch of records is sorted into a run. Runs are
distributed over ``fan_in ** levels`` nodes. At each level, nodes whose ids differ in one
base-``fan_in`` digit partition their runs by digest range, exchange the partitions and merge what
they receive. Each digest range is therefore reduced along its own binomial tree, no node holds more
than its share of the records, and a duplicate group of any size takes at most one record per run.

Records are combined only if their digest, byte length and an independent checksum all match. The
texts in each group are also compared byte by byte before any row is dropped.
"""

import heapq
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.columns import WHITESPACE_CHARS, empty_if_null, row_key
from visitledger.llm.rows import select_one_per_key, apply_bloom_filter
from visitledger.operators.joins import join_lookup
from visitledger.sources.workspace import materialize

# Records sort by deduplication key and then by priority, so the row to keep comes first.
_DEDUP_KEY_COLUMNS = ["digest", "n_bytes", "checksum"]
_PRIORITY_COLUMNS = ["minus_length", "lacks_id", "id"]
_RECORD_FORMAT = ">32sqqq?qq"
_RUN_SCHEMA = "node long, run binary"
_GROUP_SCHEMA = (
    "digest binary, n_bytes long, checksum long, "
    "best_minus_length long, best_lacks_id boolean, best_id long, group_size long"
)


class DigestCollision(Exception):
    """Raised when different texts have the same SHA-256 digest, length and checksum."""


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = 8,
    node_rows: int = 500_000,
) -> DataFrame:
    """Group exact duplicates and mark the row to keep in each group.

    Returns the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` per row.

    Texts are duplicates if they are identical after removing ASCII whitespace. The text with the
    most code points is kept, with ties broken by the smallest id. Ids must be integers.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last. Identical
    rows each count toward ``group_size``, and rows that tie on length and id are all marked as
    kept. Other columns are ignored. Empty input produces an empty result.
    """
    text = empty_if_null(text_col)
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        F.col(id_col).isNull().alias("lacks_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"),
        text.alias("text"),
    )
    normalized = texts.withColumn("bare", _remove_whitespace("text"))
    derived_cols = {
        **_identity_of("bare"),
        "minus_length": -F.length("text").cast("long"),
    }
    records = materialize(
        normalized.withColumns(derived_cols).drop("text", "bare"), "digests"
    )
    groups = materialize(
        _tree_merge_records(records, fan_in, node_rows), "digest-groups"
    )
    members = materialize(
        join_lookup(records, groups, _DEDUP_KEY_COLUMNS, "inner"), "group-members"
    )
    _check_digest_collisions(texts, members.filter(F.col("group_size") > 1))

    return members.select(
        F.when(~F.col("lacks_id"), F.col("id")).alias(id_col),
        F.when(~F.col("best_lacks_id"), F.col("best_id")).alias("keep_id"),
        "group_size",
        (
            F.struct(*_PRIORITY_COLUMNS)
            == F.struct(*(f"best_{name}" for name in _PRIORITY_COLUMNS))
        ).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all columns."""
    canonical_rows = find_exact_duplicates(
        docs, id_col=id_col, text_col=text_col
    ).filter("kept")
    keys = (
        canonical_rows.groupBy("text_sha256").agg(F.min("row_key")).drop("text_sha256")
    )
    return select_one_per_key(docs, keys, id_col, text_col)


def _remove_whitespace(text_col: str) -> Column:
    # Most whitespace is plain spaces, which a literal replace removes much faster than a regex.
    return F.regexp_replace(
        F.replace(text_col, F.lit(" ")), f"[{WHITESPACE_CHARS}]+", ""
    )


def _identity_of(bare: str) -> dict[str, Column]:
    return {
        "digest": F.unhex(F.sha2(bare, 256)),
        "n_bytes": F.octet_length(bare).cast("long"),
        "checksum": F.xxhash64(bare),
    }


def _tree_merge_records(records: DataFrame, fan_in: int, node_rows: int) -> DataFrame:
    """Return the highest-priority record and the group size for each deduplication key."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_nodes = max(n_partitions, records.count() / node_rows)
    levels = 1
    while fan_in**levels < min_nodes:
        levels += 1

    leaves = records.select(*_DEDUP_KEY_COLUMNS, *_PRIORITY_COLUMNS, F.lit(1))
    runs = leaves.mapInArrow(_MergeLevel(0, levels, fan_in).sort_batches, _RUN_SCHEMA)
    for level in range(1, levels):
        runs = _MergeLevel(level, levels, fan_in).pass_on(runs)
    return runs.groupBy("node").applyInArrow(_root, _GROUP_SCHEMA)


@dataclass(frozen=True)
class _MergeLevel:
    """The sort, merge and partition steps for one level of the merge tree."""

    level: int
    levels: int
    fan_in: int

    def sort_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if run := sorted(zip(*(column.to_pylist() for column in batch.columns))):
                _, _, checksum, *_ = run[0]
                yield self._deal(checksum % self.fan_in**self.levels, _fold(run))

    def pass_on(self, runs: DataFrame) -> DataFrame:
        def merge_and_partition(received: pa.Table) -> pa.Table:
            return pa.table(self._deal(received["node"][0].as_py(), _merge(received)))

        return runs.groupBy("node").applyInArrow(merge_and_partition, _RUN_SCHEMA)

    def _deal(self, node: int, run: Iterable[tuple]) -> pa.RecordBatch:
        """Partition a run by digest range, routing each range to the peer with that id digit."""
        stride = self.fan_in**self.level
        first_peer = node - node // stride % self.fan_in * stride

        def get_range_index(record: tuple) -> int:
            return (
                int.from_bytes(record[0][:8]) * stride * self.fan_in >> 64
            ) % self.fan_in

        runs_by_peer = {
            first_peer
            + digit * stride: b"".join(struct.pack(_RECORD_FORMAT, *r) for r in records)
            for digit, records in groupby(run, get_range_index)
        }
        return pa.record_batch(
            {"node": list(runs_by_peer), "run": list(runs_by_peer.values())}
        )


def _root(received: pa.Table) -> pa.Table:
    col_names = [field.split()[0] for field in _GROUP_SCHEMA.split(",")]
    return pa.table(
        [pa.array(column) for column in zip(*_merge(received))], names=col_names
    )


def _merge(received: pa.Table) -> Iterator[tuple]:
    runs = (
        struct.iter_unpack(_RECORD_FORMAT, run) for run in received["run"].to_pylist()
    )
    return _fold(heapq.merge(*runs))


def _fold(run: Iterable[tuple]) -> Iterator[tuple]:
    """Deduplicate a sorted run, keeping the first record per key and summing the counts."""
    for _, (first, *duplicates) in groupby(
        run, lambda record: record[: len(_DEDUP_KEY_COLUMNS)]
    ):
        yield *first[:-1], first[-1] + sum(duplicate[-1] for duplicate in duplicates)


def _check_digest_collisions(texts: DataFrame, copies: DataFrame) -> None:
    """Raise ``DigestCollision`` if any duplicate group contains different normalized texts."""
    candidates = apply_bloom_filter(texts, "row_key", copies)
    normalized = candidates.select(_remove_whitespace("text").alias("bare"))
    variants = normalized.distinct().withColumns(_identity_of("bare"))
    if (
        collision := variants.groupBy(*_DEDUP_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise DigestCollision(collision["digest"].hex())
