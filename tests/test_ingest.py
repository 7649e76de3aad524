import uuid
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.clinic import make_clinic_tables
from tests.support import (
    make_arrow_table,
    assert_df_equal,
    connect_duckdb,
    list_data_files,
    collect_sorted_rows,
)
from visitledger.period import DEFAULT_PERIOD
from visitledger.plans import ingest
from visitledger.plans.ingest.history import get_versions_as_of
from visitledger.plans.repeatable import visit_export
from visitledger.sources.schema_check import SchemaMismatch, find_missing_columns
from visitledger.sources.schemas import SCHEMAS
from visitledger.sources.tables import open_tables
from visitledger.sqlspec import build_spec_sql


def test_load_is_idempotent_and_output_is_readable_as_source(spark, messy, out):
    for _ in range(2):
        report_df = ingest.source_load(spark, messy, output_dir=out)
    assert_df_equal(report_df, connect_duckdb(messy).sql(build_spec_sql("source_load")))

    july_df = open_tables(spark, out).within("opitemrece", DEFAULT_PERIOD)
    expected_sql = (
        "FROM opitemrece WHERE vn <> '' AND strftime(vstdate, '%Y-%m') = '2025-07'"
    )
    # Corrupt June's files to verify that partition pruning skips them.
    for file in list_data_files(
        f"{out}/opitemrece.parquet/outcome=loaded/service_month=2025-06"
    ):
        file.write_bytes(b"damaged")
    assert_df_equal(july_df, connect_duckdb(messy).sql(expected_sql))


def test_load_writes_nothing_on_schema_mismatch(spark, source, out):
    source_dir = source(**make_clinic_tables())
    person_table = pq.read_table(f"{source_dir}/person.parquet").drop_columns("cid")
    invalid_table = person_table.set_column(
        0, "hospcode", person_table["hospcode"].cast("int32")
    )
    pq.write_table(invalid_table, f"{source_dir}/person.parquet")
    with pytest.raises(
        SchemaMismatch, match="hospcode should be string but is int; cid .*missing"
    ):
        ingest.source_load(spark, source_dir, output_dir=out)
    assert list_data_files(out) == []


def test_load_error_identifies_file_with_missing_column(spark, source, out):
    person_path = Path(source(**make_clinic_tables()), "person.parquet")
    person_table = pq.read_table(person_path)
    person_path.unlink()
    person_path.mkdir()
    pq.write_table(person_table, person_path / "whole.parquet")
    pq.write_table(person_table.drop_columns("cid"), person_path / "incomplete.parquet")
    with pytest.raises(SchemaMismatch, match="cid is missing in .*incomplete.parquet"):
        ingest.source_load(spark, str(person_path.parent), output_dir=out)
    assert list_data_files(out) == []


@pytest.mark.parametrize("name", ["opitemrece", "doctor_operation"])
def test_distinguishes_missing_from_all_null_columns_of_any_type(spark, tmp_path, name):
    all_null_table = make_arrow_table(name, [dict.fromkeys(SCHEMAS[name].names)])
    for column in all_null_table.column_names:
        pq.write_table(all_null_table.drop_columns(column), tmp_path / column)
    missing_columns = collect_sorted_rows(
        find_missing_columns(spark, SCHEMAS[name], [str(tmp_path)])
    )
    assert [(Path(file).name, column) for file, column in missing_columns] == [
        (column, column) for column in sorted(all_null_table.column_names)
    ]


def test_backdated_row_renumbers_and_merges_versions(spark, source, out):
    def make_visit_row(scheme, day):
        return {"vn": "1", "pttype": scheme, "loaded_at": f"2025-07-0{day}"}

    for rows in (
        [make_visit_row("A", 1), make_visit_row("B", 2), make_visit_row("C", 3)],
        [make_visit_row("A", 2)],
    ):
        history_df = ingest.visit_version_history(
            spark, source(ovst=rows), output_dir=out
        )
    assert collect_sorted_rows(history_df, "version_no", "pttype") == [
        (1, "A"),
        (2, "C"),
    ]


def test_history_updates_incrementally_and_supports_point_in_time_queries(
    spark, source, out
):
    visit_rows = [
        {"vn": "1", "pttype": scheme, "loaded_at": f"2025-07-0{day}"}
        for day, scheme in enumerate(["A", "B", "B", None, "A"], start=1)
    ]
    for snapshot in (visit_rows[:2], visit_rows, visit_rows):
        history_df = ingest.visit_version_history(
            spark, source(ovst=snapshot), output_dir=out
        )
    assert collect_sorted_rows(history_df, "version_no", "pttype", "valid_to") == [
        (1, "A", datetime(2025, 7, 2)),
        (2, "B", datetime(2025, 7, 4)),
        (3, None, datetime(2025, 7, 5)),
        (4, "A", None),
    ]
    assert collect_sorted_rows(
        get_versions_as_of(history_df, datetime(2025, 7, 2)), "version_no"
    ) == [(2,)]
