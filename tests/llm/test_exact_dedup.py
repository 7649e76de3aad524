import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from visitledger.llm import exact_dedup
from visitledger.llm.exact_dedup import DigestCollision, find_exact_duplicates

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        text = text or ""
        groups[re.sub("[ \t-\r]", "", text)].append(
            (-len(text), doc_id is None, doc_id)
        )
    for normalized_text, sort_keys in groups.items():
        best_key, digest = (
            min(sort_keys),
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        yield from (
            (key[2], best_key[2], len(sort_keys), key == best_key, digest)
            for key in sort_keys
        )


def test_edge_case_rows_match_brute_force(spark):
    assert to_multiset(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)), *COLUMNS
    ) == to_multiset(brute_force_duplicates(EDGE_CASE_ROWS))


def test_deep_merge_tree_handles_skewed_group_across_many_runs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    seeds = [0 if n % 3 == 0 else rng.randrange(150) for n in range(600)]
    rows = [
        (n, generate_text(seed, 4) + rng.choice(["", " ", "\n\t"]))
        for n, seed in enumerate(seeds)
    ]
    result_df = find_exact_duplicates(documents(spark, rows), fan_in=3, node_rows=10)
    assert to_multiset(result_df, *COLUMNS) == to_multiset(brute_force_duplicates(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def force_hash_collisions(monkeypatch, *field_names):
    """Patch the given deduplication key fields to be constant for all texts."""
    original_identity_of = exact_dedup._identity_of
    constant_fields = {
        name: original_identity_of(F.lit("same"))[name] for name in field_names
    }
    monkeypatch.setattr(
        exact_dedup,
        "_identity_of",
        lambda text: original_identity_of(text) | constant_fields,
    )


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    force_hash_collisions(monkeypatch, "digest")
    result_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    )
    assert to_multiset(result_df, "doc_id", "keep_id") == to_multiset(
        [(1, 1), (2, 2), (3, 1)]
    )


def test_raises_when_digest_and_checksum_both_collide(spark, monkeypatch):
    force_hash_collisions(monkeypatch, "digest", "checksum")
    with pytest.raises(DigestCollision):
        find_exact_duplicates(documents(spark, [(1, "ab"), (2, "cd")]))
