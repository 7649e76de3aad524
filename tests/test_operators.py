"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from visitledger.operators.baskets import (
    compute_associations,
    aggregate_duplicate_baskets,
    find_frequent_itemsets,
)
from visitledger.operators.components import connected_components
from visitledger.operators.dedupe import max_row_per_key, min_row_per_key
from visitledger.operators.history import build_version_history
from visitledger.operators.joins import as_of_join
from visitledger.operators.ranking import exact_percentiles
from visitledger.operators.spellings import find_single_edit_edges


@pytest.fixture
def frame(spark):
    return lambda rows, column_names: spark.createDataFrame(
        pa.table(list(zip(*rows)), column_names.split())
    )


@pytest.fixture
def rng():
    return random.Random(7)


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_deduplication_keeps_one_intact_row_per_key(frame):
    df = frame(
        [("k", 1, "z"), ("k", 2, "a"), ("k", None, "m"), (None, 5, None)], "key a b"
    )
    assert collect_sorted_rows(min_row_per_key(df, ["key"])) == [
        (None, 5, None),
        ("k", None, "m"),
    ]
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["b"])) == [
        (None, 5, None),
        ("k", 1, "z"),
    ]


def test_connected_components_on_path_star_and_random_graphs(frame, rng):
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (9, 9),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ] * 2
    assert collect_sorted_rows(
        connected_components(frame(edges, "a b"))
    ) == reference_components(edges)


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(frame, rng):
    words = sorted(
        {"".join(rng.choices("abก😀1", k=rng.randrange(7))) for _ in range(300)}
    )

    def get_deletion_variants(word):
        return {
            (i, word[:i] + word[i + 1 :]) for i, char in enumerate(word) if char != "1"
        }

    expected = [
        (left, right)
        for left, right in combinations(sorted(words, key=len), 2)
        if get_deletion_variants(left) & get_deletion_variants(right)
        or left in {variant for _, variant in get_deletion_variants(right)}
    ]
    edges = collect_sorted_rows(
        find_single_edit_edges(frame(zip(words), "word"), protected="1")
    )
    assert reference_components(edges) == reference_components(expected)


def test_frequent_itemsets_count_large_basket_without_truncation(frame, rng):
    small_baskets = [sorted(rng.sample(range(9), rng.randrange(7))) for _ in range(80)]
    small_baskets += [[item] for item in range(100, 900)] * 3
    itemset_counts = Counter(
        s
        for b in small_baskets
        for n in range(1, len(b) + 1)
        for s in combinations(b, n)
    )
    expected = [
        (list(itemset), n + 1) for itemset, n in itemset_counts.items() if n + 1 >= 4
    ]

    baskets_df = aggregate_duplicate_baskets(
        frame(zip([*small_baskets, list(range(1000))]), "items"), "items"
    )
    assert collect_sorted_rows(
        find_frequent_itemsets(baskets_df, "items", 4)
    ) == sort_rows(expected)


def test_associations_count_pairs_in_small_and_large_baskets(frame, rng):
    baskets = [
        sorted(rng.sample(range(150), size))
        for size in [0, 1, 3, 5, 8] * 30 + [100, 140]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    associations_df = compute_associations(
        aggregate_duplicate_baskets(frame(zip(baskets), "items"), "items"),
        "items",
        "items",
        3,
    )
    expected = sorted((*pair, n) for pair, n in pair_counts.items() if n >= 3)
    assert (
        collect_sorted_rows(associations_df, "item", "partner", "together") == expected
    )


def test_percentiles_are_exact_across_buckets_ties_and_signs(frame, rng):
    values_by_key = {
        "spread": [rng.randrange(-(10**9), 10**9) for _ in range(500)],
        "close": [10**15 + rng.randrange(50) for _ in range(200)] + [0] * 60,
        "single": [-4],
    }
    df = frame(
        [(key, value) for key, values in values_by_key.items() for value in values],
        "key value",
    )
    histogram_df = df.groupBy("key", "value").agg(F.count("*").alias("n_rows"))
    percentiles = {"a": 1, "b": 25, "c": 50, "d": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in sorted(values_by_key.items())
    ]
    assert (
        collect_sorted_rows(
            exact_percentiles(histogram_df, ["key"], "value", percentiles)
        )
        == expected
    )


def test_version_history_merges_unchanged_values_across_days(frame, rng):
    timestamps = [datetime(2025, 1, 1) + timedelta(hours=hour) for hour in range(300)]
    observations, expected = [], []
    for key, count in enumerate([1, 5, 30, 200]):
        events = [
            (ts, rng.choice(["a", "a", "a", None]))
            for ts in sorted(rng.sample(timestamps, count))
        ]
        observations += [
            (key, ts, value, 7 if ts == events[0][0] else 1) for ts, value in events
        ]
        version_starts = [
            next(run) for _, run in groupby(events, lambda event: event[1])
        ]
        end_times = [ts for ts, _ in version_starts[1:]] + [None]
        expected += [
            (key, 7 + i, value, ts, end_times[i])
            for i, (ts, value) in enumerate(version_starts)
        ]
    df = frame(observations, "key at value step")
    assert (
        collect_sorted_rows(build_version_history(df, ["key"], "at", ["value"], "step"))
        == expected
    )


def test_as_of_join_respects_both_lookback_bounds(frame, rng):
    days = [date(1969, 11, 1) + timedelta(days=n) for n in range(150)]
    history_days = sorted(rng.sample(days, 12))
    left_df = frame(
        [(key, day) for key in ("k", "other", None) for day in days], "key day"
    )
    history_df = frame(
        [(key, day) for key in ("k", None) for day in history_days], "key seen"
    )
    expected = [
        (
            key,
            day,
            max(
                (d for d in history_days if key == "k" and 0 < (day - d).days <= 10),
                default=None,
            ),
        )
        for key, day in collect_sorted_rows(left_df)
    ]
    assert (
        collect_sorted_rows(as_of_join(left_df, history_df, ["key"], "day", "seen", 10))
        == expected
    )
