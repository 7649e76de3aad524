"""Tests for secret scanning. All credentials are dummy values."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, to_multiset, documents
from visitledger.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc1HfN"


def find_pattern_matches(text):
    matches = [
        *(
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *((m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)),
    ]
    min_lengths = {"assign": 0, "access": 20, "hex": 24}
    return [
        (kind, start, end)
        for start, _, kind, end in sorted(matches)
        if end - start >= min_lengths[kind]
    ]


def brute_force_peak_entropy(text, char_class):
    windows = (
        text[start : start + char_class.window]
        for start in range(len(text) - char_class.window + 1)
    )
    window_counts = (
        Counter(window).values()
        for window in windows
        if set(window) <= set(char_class.alphabet)
    )
    entropies = (
        -sum(n / char_class.window * math.log2(n / char_class.window) for n in counts)
        for counts in window_counts
    )
    return max(entropies, default=None)


def test_pattern_findings_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "Token",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "A1" * 4,
        "0f" * 6,
        "abc",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} password = 'hunter22'"),
        (21, "token=token: abcdefgh"),
        (22, f"é {'ab' * 12} " * 3000),
        *((100 + n, "".join(rng.choices(fragments, k=60))) for n in range(200)),
    ]
    actual = [
        (row.doc_id, [f[:3] for f in row.findings if not f.kind.startswith("entropy")])
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], find_pattern_matches(row[1] or "")) for row in rows
    )


@pytest.mark.parametrize(
    "of", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, of):
    rng = random.Random(5)
    texts = [
        "",
        "A" * 3000,
        "A" * 1015 + of.alphabet[:20] + "A" * 50,
        *(
            "".join(rng.choices(of.alphabet[:n] * 9 + "!", k=90))
            for n in range(2, 60, 3)
        ),
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        "doc_id", peak_entropy(F.col("text"), of)
    )
    expected = {n: brute_force_peak_entropy(text, of) for n, text in enumerate(texts)}
    assert dict(entropy_df.collect()) == pytest.approx(expected, abs=1e-9)


def test_entropy_scan_detects_unlabelled_keys_and_skips_allowlisted_values(spark):
    texts = [
        f"😀 use {RANDOM_KEY} here",
        "9F8A3C71D2E6B5049AC37E1D58B2",
        "3f2b8c1e-9a47-4d60-b5e2-7c81d9f0a6e3",
        f"sha256-{RANDOM_KEY}",
        "AbstractSingletonProxyFactoryBean /usr/local/lib/python3/site-packages",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ 31415926535897932384626433ABC_example",
        "password=changeme-Zq8Lp3Vx7Kd2",
    ]
    docs = documents(spark, enumerate(texts))

    def collect_spans(**options):
        rows = scan_secrets(docs, **options).collect()
        return [(row.doc_id, *finding[:3]) for row in rows for finding in row.findings]

    other_spans = [(1, "entropy_hex", 0, 28), (5, "hex", 27, 53), (6, "assign", 0, 30)]
    assert collect_spans() == [(0, "entropy_mixed", 6, 30), *other_spans]
    assert collect_spans(allowed=[*ALLOWLIST_PATTERNS, RANDOM_KEY]) == other_spans


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
