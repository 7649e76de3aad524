"""Physical plan tests for pushdown, broadcast joins, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_sample_dir
from visitledger.operators.joins import join_lookup, join_skewed
from visitledger.period import DEFAULT_PERIOD
from visitledger.plans.activity import facility_month_scorecard
from visitledger.plans.export import monthly_export_backfill
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import FIXED_STAMP
from visitledger.plans.inbox import resubmission_changes
from visitledger.plans.inbox.conform import get_accepted_rows
from visitledger.plans.inbox.consolidate import consolidate_visits
from visitledger.plans.lookups import PROVIDER_KEY, build_provider_lookup
from visitledger.plans.quality import audit_visit_sample
from visitledger.sources.export_store import ParquetExportStore
from visitledger.sources.schemas import SERVICE_DATE_COLUMNS
from visitledger.sources.tables import open_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return open_tables(spark, get_sample_dir("sf0.001"))


def test_export_pushes_down_date_filters_and_avoids_python_udfs(tables):
    plan = get_executed_plan(build_export(tables, DEFAULT_PERIOD, FIXED_STAMP))
    dated_table_scans = re.findall(
        rf"FileScan .*/(?:{'|'.join(SERVICE_DATE_COLUMNS)})\..*", plan
    )
    assert len(dated_table_scans) >= 5
    assert all(
        re.search(r"GreaterThanOrEqual\(\w+,2025-07-01", scan)
        for scan in dated_table_scans
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window|Expand|SinglePartition", plan
    )


def test_export_shuffles_by_visit_once_per_input(tables, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(build_export(tables, DEFAULT_PERIOD, FIXED_STAMP))
    # One shuffle each for visits, sequence numbers, screenings, diagnoses, charges and procedures.
    assert len(re.findall(r"Exchange hashpartitioning\(hospcode#\d+, vn#", plan)) == 6


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_backfill_does_not_shuffle_after_visit_aggregation(
    spark, tables, configure, monkeypatch, out, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    written_dfs = []
    original_writer = ParquetExportStore._writer
    monkeypatch.setattr(
        ParquetExportStore,
        "_writer",
        lambda store, df: written_dfs.append(df) or original_writer(store, df),
    )
    monthly_export_backfill(spark, tables, output_dir=out)

    (export_df,) = written_dfs
    plan = spark._jvm.PythonSQLUtils.explainString(
        export_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(shuffle_inputs) >= 6
    assert not [
        columns for columns in shuffle_inputs if re.search("chiefcomp|list_", columns)
    ]


def test_lookup_is_broadcast_only_when_inputs_are_below_threshold(tables, configure):
    def get_join_plan():
        return get_executed_plan(
            join_lookup(tables["ovstdiag"], build_provider_lookup(tables), PROVIDER_KEY)
        )

    assert "SortMergeJoin" not in get_join_plan()
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_join_plan()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    skewed_df = spark.range(0, 150_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("id").alias("total"))
    shares_df = (
        join_skewed(skewed_df, totals_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id / total) AS s"))
    )
    mismatches_df = shares_df.filter("abs(s - 1) > 1e-9")
    assert mismatches_df.collect() == []
    assert "skew=true" in get_executed_plan(mismatches_df)


def test_audit_sample_applies_group_limit_before_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(audit_visit_sample(spark, tables)),
    )


def test_scorecard_prunes_export_text_columns(spark, tables):
    plan = get_executed_plan(facility_month_scorecard(spark, tables))
    assert "|qty=" not in plan
    assert "cc:string" not in plan


def test_scorecard_prunes_demographic_and_coverage_columns(spark, tables):
    plan = get_executed_plan(facility_month_scorecard(spark, tables))
    read_schemas = re.findall(
        r"FileScan .*/(?:ovst|person)\.parquet.*ReadSchema: (.*)", plan
    )
    scanned_columns = set(re.findall(r"(\w+):", " ".join(read_schemas)))
    assert scanned_columns == {
        "hospcode",
        "vn",
        "hn",
        "vstdate",
        "patient_hn",
        "person_id",
    }
    assert "instype" not in plan


def test_consolidation_scans_and_shuffles_the_inbox_once(tables):
    plan = get_executed_plan(consolidate_visits(get_accepted_rows(tables)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_resubmission_comparison_does_not_rescan_inbox(spark, tables):
    assert "export_inbox" not in get_executed_plan(resubmission_changes(spark, tables))
