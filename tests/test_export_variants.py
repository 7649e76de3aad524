"""Tests for per-facility folder exports, source key repair and de-identified releases."""

import hashlib
import hmac
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.clinic import make_clinic_tables
from tests.support import connect_duckdb, collect_sorted_rows, get_sample_dir
from visitledger.cli import main
from visitledger.functions.privacy import pseudonymize
from visitledger.period import DEFAULT_PERIOD
from visitledger.plans import export, repeatable
from visitledger.plans.export.folders import get_failed_folders
from visitledger.sqlspec import build_spec_sql


def test_cli_processes_multiple_folders_even_if_all_fail(spark, tmp_path, out):
    folders = [str(tmp_path / name) for name in "ab"]
    main(
        [
            "export_facility_folders",
            *folders,
            "--period",
            "2025-07",
            "--output-dir",
            out,
        ]
    )
    assert list(get_failed_folders(spark, out, DEFAULT_PERIOD)) == ["a", "b"]


def test_key_repair_changes_export_and_persists_across_refresh(spark, source, out):
    tables = make_clinic_tables()
    tables["opitemrece"][2] |= {"vn": "1 ", "icode": " é"}
    tables["opdscreen"].append({"vn": "3 "})
    report_df = export.source_key_repair(spark, source(**tables), output_dir=out)
    assert collect_sorted_rows(
        report_df, "hdc_date", "change_type", "changed_columns", "price", "old_price"
    ) == [
        ("1", "changed", "cost,price", "56.03", "6.03"),
        ("3", "gained", None, None, None),
    ]
    repaired_dir = f"{out}/repaired"
    assert collect_sorted_rows(
        spark.read.parquet(f"{repaired_dir}/repaired_cells").filter("cells > 0")
    ) == [
        ("lookups", "loginname", 1),
        ("opdscreen", "vn", 1),
        ("opitemrece", "staff", 3),
        ("opitemrece", "vn", 1),
    ]
    assert export.source_key_repair(spark, repaired_dir).collect() == []

    repeatable.visit_export(spark, repaired_dir, output_dir=f"{out}/export")
    tables["opitemrece"].append(
        {"vn": "1  ", "vstdate": "2025-07-01", "sum_price": "4"}
    )
    refreshed_df = repeatable.export_late_row_refresh(
        spark, source(**tables), output_dir=f"{out}/export"
    )
    assert collect_sorted_rows(refreshed_df, "hdc_date", "price") == [
        ("1", "60.03"),
        ("2", None),
        ("3", None),
    ]


def test_release_matches_sql_spec_and_accounts_for_every_visit(spark, out):
    sample_dir = get_sample_dir("sf0.01")
    released_rows = export.deidentified_release(
        spark, sample_dir, output_dir=out
    ).collect()
    expected = (
        connect_duckdb(sample_dir).sql(build_spec_sql("deidentified_visits")).fetchall()
    )

    def group_visits_by_patient(rows):
        visits_by_patient = {}
        for *attributes, patient, a, b, c, d, e in rows:
            visits_by_patient.setdefault(str(patient), []).append(
                str([*attributes, a, b, c, d, e])
            )
        return sorted(map(sorted, visits_by_patient.values()))

    assert group_visits_by_patient(released_rows) == group_visits_by_patient(expected)
    withheld_count = len(
        connect_duckdb(sample_dir).sql(build_spec_sql("visit_export"))
    ) - len(released_rows)
    assert spark.read.parquet(f"{out}/withheld").count() == withheld_count
    level_counts = Counter(row.release_level for row in released_rows) + Counter(
        {None: withheld_count}
    )
    assert dict(collect_sorted_rows(spark.read.parquet(f"{out}/log"))) == level_counts


def test_release_withholds_all_visits_when_too_few_patients(spark, source, out):
    assert (
        export.deidentified_release(
            spark, source(**make_clinic_tables()), output_dir=out
        ).collect()
        == []
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out}/withheld")) == [
        ("00001", "1"),
        ("00001", "2"),
    ]


def test_pseudonymize_matches_hmac_sha256(spark):
    # Dummy secret, used only for this test.
    (token,) = spark.range(1).select(pseudonymize(F.lit("ไข้"), "secret")).first()
    assert (
        token
        == hmac.digest(
            hashlib.sha512(b"secret").digest(), "ไข้".encode(), "sha256"
        ).hex()
    )
