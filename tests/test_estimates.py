"""Test sketch estimates against exact results, and the statistical properties of audit sampling."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import connect_duckdb, collect_sorted_rows, get_sample_dir
from visitledger.plans.drugs import approx_common_regimens
from visitledger.plans.finance import approx_visit_price_quantiles
from visitledger.plans.patients import approx_people_served
from visitledger.plans.quality import audit_visit_sample
from visitledger.sqlspec import build_spec_sql


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy):
    return messy if request.param == "messy" else get_sample_dir("sf0.1")


def test_people_served(spark, folder, out):
    exact = connect_duckdb(folder).sql(build_spec_sql("exact_people_served")).fetchall()
    exact = {tuple(key): people for *key, people in exact}
    actual_rows = collect_sorted_rows(
        approx_people_served(spark, folder, output_dir=out)
    )
    assert len(actual_rows) == len(exact)
    for *key, people in actual_rows:
        assert people == pytest.approx(exact[tuple(key)], rel=0.05, abs=2)
    sketches_df = spark.read.parquet(f"{out}/sketches")
    assert sketches_df.columns == ["hospcode", "service_month", "sketch"]


def test_price_quantiles(spark, folder):
    prices = defaultdict(list)
    visits = (
        connect_duckdb(folder)
        .sql(build_spec_sql("visit_prices"))
        .filter("price IS NOT NULL")
    )
    for hospcode, price in visits.select("hospcode", "price").order("price").fetchall():
        prices[hospcode].append(price)
        prices[None].append(price)

    actual_rows = collect_sorted_rows(approx_visit_price_quantiles(spark, folder))
    assert len(actual_rows) == len(prices)
    for hospcode, n, *estimates in actual_rows:
        assert n == len(prices[hospcode])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(prices[hospcode], estimate) + 1
            max_rank = bisect_right(prices[hospcode], estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_common_regimens(spark, folder, configure):
    # Use enough shuffle partitions to exercise both merge stages.
    configure(
        {"spark.sql.shuffle.partitions": "260", "spark.sql.adaptive.enabled": "false"}
    )
    exact = dict(
        connect_duckdb(folder).sql(build_spec_sql("regimen_counts")).fetchall()
    )
    n = sum(exact.values())
    actual_rows = collect_sorted_rows(approx_common_regimens(spark, folder))
    assert {row[0] for row in actual_rows} >= {
        name for name in exact if exact[name] >= 0.002 * n
    }
    for regimen, visits, total_visits in actual_rows:
        assert total_visits == n
        assert exact[regimen] >= 0.0015 * n
        assert abs(visits - exact[regimen]) <= 0.0005 * n


def test_sample_contains_source_visits_and_weights_sum_to_population_size(spark, messy):
    visits = set(
        connect_duckdb(messy).sql(build_spec_sql("first_dated_visits")).fetchall()
    )
    stratum_sizes = Counter((hospcode, month) for hospcode, _, month in visits)
    sample = collect_sorted_rows(audit_visit_sample(spark, messy))
    assert [row[:3] for row in sample] == [
        (*stratum, n + 1)
        for stratum in sorted(stratum_sizes)
        for n in range(min(stratum_sizes[stratum], 10))
    ]
    assert len({(row[0], row[3], row[1]) for row in sample} & visits) == len(sample)
    assert sum(row[5] for row in sample) == pytest.approx(len(visits))


def test_sample_is_uniform_and_depends_only_on_seed_and_stratum_visits(spark, source):
    visits = [
        {"hospcode": f"{code:05d}", "vn": f"{vn:02d}", "vstdate": "2025-07-01"}
        for code in range(400)
        for vn in range(40)
    ]
    sample = collect_sorted_rows(audit_visit_sample(spark, source(ovst=visits)))
    # Each visit number is expected to be sampled 100 times, with a standard deviation of about 9.
    counts_by_vn = Counter(row[3] for row in sample)
    assert len(counts_by_vn) == 40 and all(
        60 < count < 140 for count in counts_by_vn.values()
    )

    single_facility_dir = source(ovst=random.Random(1).sample(visits[:40] * 3, 120))
    assert (
        collect_sorted_rows(audit_visit_sample(spark, single_facility_dir))
        == sample[:10]
    )
    assert (
        collect_sorted_rows(audit_visit_sample(spark, single_facility_dir, seed=2))
        != sample[:10]
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_people_served,
        approx_visit_price_quantiles,
        approx_common_regimens,
        audit_visit_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, source, job):
    assert job(spark, source()).collect() == []
