import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from visitledger.llm.simhash import find_near_duplicate_edges, simhash_components


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_close_pairs(fingerprints, max_bits):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


def test_components_match_brute_force(spark):
    words = generate_text(20, 700).split()
    sliding_window_rows = [(100 - n, " ".join(words[n : n + 600])) for n in range(60)]
    rows = [
        *EDGE_CASE_ROWS,
        *sliding_window_rows,
        (200, "ONE two"),
        (201, "one\nTWO"),
        (202, "ÖNE two"),
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = reference_components(
        fingerprints, brute_force_close_pairs(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        ids = (
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in components[fingerprint]
        )
        return min((n for n in ids if n is not None), default=None)

    expected = [
        (row[0], f"{fp:016x}", get_min_doc_id(fp))
        for row, fp in zip(rows, fingerprints)
    ]
    actual_df = simhash_components(documents(spark, rows))
    assert to_multiset(
        actual_df, "doc_id", "fingerprint", "component_id"
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "max_bits, segment_bits", [(1, 2), (2, 2), (2, 8), (3, 4), (4, 16)]
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, configure, max_bits, segment_bits
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(max_bits)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        bits_to_flip = rng.sample(range(64), rng.randint(1, max_bits + 1))
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = {value - 2**64 * (value >> 63) for value in unsigned}

    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node long"
    ).coalesce(2)
    edges = find_near_duplicate_edges(nodes_df, max_bits, segment_bits).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, max_bits)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).collect() == []
