import random
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents
from visitledger.llm.mixing import plan_mix, assign_round_robin_weights


def make_weights_df(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    ).coalesce(1)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["", "B", "a", "s10", "s2", "\uffff", "😀", None]
    weights_df = assign_round_robin_weights(
        documents(spark, [(1, "x", name) for name in sources * 2]), [3, 1, 2]
    )
    assert to_multiset(weights_df) == to_multiset(zip(sources, [3, 1, 2] * 3))


def test_redistributes_excess_until_no_target_exceeds_epoch_cap(spark):
    sizes = {"tiny": 10, "small": 130, "large": 460, "unweighted": 100, "wordless": 0}
    rows = [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())]
    weights_df = make_weights_df(
        spark, {"tiny": 1.0, "small": 1.0, "large": 1.0, "wordless": 1.0}
    )
    plan = plan_mix(documents(spark, rows), weights_df, max_epochs=2)
    expected_targets = {
        "tiny": 20,
        "small": 260,
        "large": 420,
        "unweighted": 0,
        "wordless": 0,
    }
    assert to_multiset(plan, "source", "target") == to_multiset(
        expected_targets.items()
    )


def test_source_totals_are_within_one_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(3)
    rows = [(n, "w " * rng.randint(0, 30), rng.choice("aabc")) for n in range(3000)]
    weights_df = make_weights_df(spark, {"a": 1.0, "b": 1.3, "c": 0.4})
    plan = plan_mix(documents(spark, rows), weights_df, fan_in=8).collect()
    for source in "abc":
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            < 30
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )
    assert to_multiset(
        plan_mix(documents(spark, rows[::-1]).repartition(5), weights_df, fan_in=8)
    ) == to_multiset(plan)


def test_sampling_probability_is_independent_of_document_size(spark):
    sizes, n_sources = [1, 2, 5, 20, 60], 2000
    rows = [
        (n * 99 + size, "w " * size, str(n)) for n in range(n_sources) for size in sizes
    ]
    weights_df = make_weights_df(spark, {str(n): 1.0 for n in range(n_sources)})
    plan = plan_mix(documents(spark, rows), weights_df, volume=0.3, fan_in=2).collect()
    sample_counts = Counter(row.size for row in plan if row.copies)
    assert [sample_counts[size] / n_sources for size in sizes] == pytest.approx(
        [0.3] * 5, abs=0.04
    )


def test_edge_case_rows_are_sized_and_duplicates_get_equal_copy_counts(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, [3, 1, 2]), volume=1.5, max_epochs=2
    ).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(expected_sizes)
    assert all(0 <= row.copies <= 2 for row in plan)
    assert len({(row.row_key, row.copies) for row in plan}) == len(set(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs, [1])).collect() == []
