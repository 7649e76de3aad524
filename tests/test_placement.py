"""Tests for sharding exports by facility."""

from collections import Counter

from pyspark.sql import functions as F

from tests.clinic import make_clinic_tables
from tests.support import (
    assert_df_equal,
    connect_duckdb,
    list_data_files,
    collect_sorted_rows,
)
from visitledger.period import ALL_MONTHS
from visitledger.plans import repeatable
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import FIXED_STAMP
from visitledger.plans.export.placement import FacilityShardStrategy
from visitledger.sources.tables import open_tables
from visitledger.sqlspec import build_spec_sql


def test_sharded_export_matches_sql_spec_on_all_44_columns(spark, messy):
    tables = open_tables(spark, messy)
    visits_df = tables.within("ovst", ALL_MONTHS)
    strategy = FacilityShardStrategy(
        visits_df, visits_per_shard=visits_df.count() // 10
    )
    export_df = build_export(tables, ALL_MONTHS, FIXED_STAMP, strategy)
    assert_df_equal(
        export_df, connect_duckdb(messy).sql(build_spec_sql("monthly_exports"))
    )


def test_sharding_balances_partitions_and_splits_only_large_facilities(spark):
    visits_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 'large', string(id % 100)) AS hospcode", "string(id) AS vn"
    )
    sharded_df = FacilityShardStrategy(visits_df, visits_per_shard=1_000).deal(
        visits_df
    )
    assignments = collect_sorted_rows(
        sharded_df.select("hospcode", F.spark_partition_id())
    )
    assert len(assignments) == 20_000
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values()) < 1_100
    )
    partitions_per_facility = Counter(hospcode for hospcode, _ in set(assignments))
    assert partitions_per_facility.pop("large") == 10
    assert set(partitions_per_facility.values()) == {1}


def test_sharding_handles_empty_input(spark):
    visits_df = spark.range(0).selectExpr("'a' AS hospcode", "'1' AS vn")
    assert FacilityShardStrategy(visits_df).deal(visits_df).collect() == []


def test_backfill_writes_one_file_per_small_facility_and_month(spark, source, out):
    repeatable.monthly_export_backfill(
        spark, source(**make_clinic_tables("00001", "00002")), output_dir=out
    )
    assert (
        list(Counter(path.parent for path in list_data_files(out)).values()) == [1] * 4
    )
