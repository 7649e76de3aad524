import csv
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.clinic import (
    EXPECTED_JULY_EXPORT,
    make_clinic_tables,
    collect_non_null_cells,
)
from tests.support import (
    assert_df_equal,
    connect_duckdb,
    list_data_files,
    sort_rows,
    collect_sorted_rows,
)
from visitledger.cli import main
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans import export, repeatable
from visitledger.plans.export.build import build_export
from visitledger.plans.export.handoff import compute_control_totals
from visitledger.plans.export.layout import FIXED_STAMP, RunStamp
from visitledger.sources.export_store import CsvExportStore, ParquetExportStore
from visitledger.sources.run_log import RunLog
from visitledger.sources.schemas import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    LOOKUP_COLUMNS,
    SERVICE_DATE_COLUMNS,
)
from visitledger.sources.tables import Tables, open_tables
from visitledger.sqlspec import build_spec_sql

AUGUST = Period.month_of(date(2025, 8, 1))


def test_export_isolates_facilities_with_identical_ids(spark, source):
    export_df = repeatable.visit_export(
        spark, source(**make_clinic_tables("00001", "00002"))
    )
    assert export_df.columns == EXPORT_COLUMNS
    assert collect_non_null_cells(export_df) == EXPECTED_JULY_EXPORT + [
        row | {"hospcode": "00002"} for row in EXPECTED_JULY_EXPORT
    ]


def test_loose_keys_ignore_case_and_trailing_spaces(spark, source):
    tables = make_clinic_tables()
    unnormalized_keys = {"vn": "1 ", "staff": "Clerk"}
    tables["opitemrece"] = [line | unnormalized_keys for line in tables["opitemrece"]]
    export_df = repeatable.visit_export(spark, source(**tables), loose_keys=True)
    assert collect_non_null_cells(export_df) == EXPECTED_JULY_EXPORT


def test_single_facility_export_uses_configured_code(spark, source):
    central_tables = open_tables(spark, source(**make_clinic_tables("99999")))

    def read_facility_table(name):
        df = (
            central_tables.lookup(name)
            if name in LOOKUP_COLUMNS
            else central_tables[name]
        )
        return df.drop("hospcode", "loaded_at")

    tables = Tables.of_one_facility(read_facility_table)
    assert (
        collect_non_null_cells(build_export(tables, DEFAULT_PERIOD, FIXED_STAMP))
        == EXPECTED_JULY_EXPORT
    )
    with pytest.raises(ValueError, match="exactly one code"):
        Tables.of_one_facility(
            lambda name: read_facility_table(name).union(read_facility_table(name))
        )


def test_typed_export_includes_internal_columns_and_excludes_citizen_id(spark, source):
    first, second = (
        export.typed_visit_export(spark, source(**make_clinic_tables()))
        .orderBy("vn")
        .collect()
    )
    assert first.list_procedure_code == ["", "2330010", "9990001"]
    assert first.list_drug_doctor_code == ["DR1"]
    assert (
        first.check_procedure_dental,
        first.check_dent_treatment,
        first.count_all,
    ) == (1, 1, 2)
    assert (
        first.diagnosis_date
        == first.line_date
        == first.procedure_date
        == date(2025, 7, 1)
    )
    assert not re.search(r"\d{13}", str([first, second]))


def test_rerun_overwrites_only_selected_facilities_and_period(spark, source, out):
    tables = make_clinic_tables("00001", "00002", "00003")
    repeatable.monthly_export_backfill(spark, source(**tables), output_dir=out)

    tables["opdscreen"] = [
        row for row in tables["opdscreen"] if row["hospcode"] != "00003"
    ]
    stamp = RunStamp(datetime(2025, 9, 1), "db", "v2")
    rerun_df = repeatable.visit_export(
        spark,
        source(**tables),
        facilities=["00002", "00003"],
        stamp=stamp,
        output_dir=out,
    )
    assert collect_sorted_rows(rerun_df, "hospcode", "hdc_date") == [
        ("00002", "1"),
        ("00002", "2"),
    ]
    assert collect_sorted_rows(
        ParquetExportStore(spark, out).read(), "hospcode", "hdc_date", "patient_lname"
    ) == [
        *[("00001", vn, "v1") for vn in "124"],
        *[("00002", vn, "v2") for vn in "12"],
        ("00002", "4", "v1"),
        ("00003", "4", "v1"),
    ]


def test_rerun_clears_selected_facility_with_no_visits(spark, source, out):
    repeatable.visit_export(spark, source(**make_clinic_tables()), output_dir=out)
    rerun_df = repeatable.visit_export(
        spark, source(), facilities=["00001"], output_dir=out
    )
    assert rerun_df.collect() == []


def test_export_stamp_defaults_to_current_time(spark, source):
    started_at = datetime.now().replace(microsecond=0)
    export_stamp = (
        export.visit_export(spark, source(**make_clinic_tables())).first().export_stamp
    )
    assert started_at <= datetime.fromisoformat(export_stamp) <= datetime.now()


def test_cli_runs_visit_export(spark, source, out):
    options = [
        "--period",
        "2025-08",
        "--run-time",
        "2025-09-02 08:00",
        "--output-dir",
        out,
    ]
    main(
        [
            "visit_export",
            source(**make_clinic_tables()),
            *options,
            "--result",
            f"{out}-result",
        ]
    )
    for df in (
        ParquetExportStore(spark, out).read(),
        spark.read.parquet(f"{out}-result"),
    ):
        actual = collect_sorted_rows(df, "hdc_date", "export_stamp", "stop_date")
        assert actual == [("4", "2025-09-02 08:00:00", "2025-08-31")]


def test_resumed_backfill_skips_completed_months(
    spark, source, out, stop_before_recording
):
    source_dir = source(**make_clinic_tables())
    stop_before_recording(AUGUST.label)
    with pytest.raises(InterruptedError):
        repeatable.monthly_export_backfill(spark, source_dir, output_dir=out)
    july_files = list_data_files(f"{out}/period={DEFAULT_PERIOD.label}")
    # Simulate a partial write of August's file.
    list_data_files(f"{out}/period={AUGUST.label}")[0].write_bytes(b"PAR1")

    resumed_df = repeatable.monthly_export_backfill(spark, source_dir, output_dir=out)
    assert_df_equal(
        resumed_df,
        connect_duckdb(source_dir).sql(build_spec_sql("monthly_export_backfill")),
    )
    assert list_data_files(f"{out}/period={DEFAULT_PERIOD.label}") == july_files


def test_manifest_and_independently_parsed_csv_match_sql_spec(spark, messy, out):
    manifest_df = repeatable.export_handoff_files(spark, messy, output_dir=out)
    assert_df_equal(
        manifest_df.drop("file_name"),
        connect_duckdb(messy).sql(build_spec_sql("export_control_totals")),
    )

    expected_rows = connect_duckdb(messy).sql(build_spec_sql("visit_export")).fetchall()
    for hospcode, file_name in collect_sorted_rows(
        manifest_df, "hospcode", "file_name"
    ):
        path = Path(out, f"period={DEFAULT_PERIOD.label}", file_name)
        with path.open(encoding="utf-8", newline="") as file:
            facility_rows = [
                [cell or "" for cell in row]
                for row in expected_rows
                if row[4] == hospcode
            ]
            assert list(csv.reader(file)) == [EXPORT_COLUMNS, *sorted(facility_rows)]


def test_csv_write_round_trips_values_and_is_idempotent(spark, out):
    edge_cases = [
        None,
        "",
        " a ",
        "007",
        '"',
        '""',
        'a\\"',
        "\\N",
        "a\r\nb",
        "\r",
        "\n",
        "#,",
        "ไข้😀",
    ]
    fixed_values = {
        "hospcode": "00001",
        "start_date": "2025-07-01",
        "stop_date": "2025-07-31",
    }
    rows = [
        tuple(fixed_values.get(name, cell) for name in EXPORT_COLUMNS)
        for cell in edge_cases
    ]
    store = CsvExportStore(spark, out)
    for _ in range(2):
        store.write(spark.createDataFrame(rows, EXPORT_SCHEMA))
    assert collect_sorted_rows(
        store.read_lines(DEFAULT_PERIOD), *EXPORT_COLUMNS
    ) == sort_rows(rows)
    assert len(list_data_files(out)) == 1

    CsvExportStore(spark, out, rows_per_file=5).write(
        spark.createDataFrame(rows, EXPORT_SCHEMA)
    )
    assert collect_sorted_rows(
        store.read_lines(DEFAULT_PERIOD), *EXPORT_COLUMNS
    ) == sort_rows(rows)
    assert len(list_data_files(out)) == 3


def test_csv_write_splits_large_facility_and_removes_stale_parts(spark, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fixed_values = {
        "hospcode": "00001",
        "start_date": "2025-07-01",
        "stop_date": "2025-07-31",
    }
    store = CsvExportStore(spark, out, rows_per_file=10)

    def write_and_collect_manifest(row_count):
        rows = [
            [fixed_values.get(name, f"{n:02d}") for name in EXPORT_COLUMNS]
            for n in range(row_count)
        ]
        store.write(spark.createDataFrame(rows[::-1], EXPORT_SCHEMA))
        manifest_df = compute_control_totals(store.read_lines(DEFAULT_PERIOD))
        return collect_sorted_rows(
            manifest_df, "part_no", "n_rows", "first_vn", "last_vn"
        )

    full_parts = [(n + 1, 10, f"{n}0", f"{n}9") for n in range(9)]
    assert write_and_collect_manifest(93) == [*full_parts, (10, 3, "90", "92")]
    assert write_and_collect_manifest(20) == full_parts[:2]


def test_refresh_resumes_after_interruption_and_reports_changes(
    spark, messy, out, stop_before_recording
):
    def fetch_export_by_key(conn):
        rows = conn.sql(build_spec_sql("visit_export")).fetchall()
        return {(row[4], row[0]): dict(zip(EXPORT_COLUMNS, row)) for row in rows}

    baseline_conn = connect_duckdb(messy)
    for name in SERVICE_DATE_COLUMNS:
        relation = baseline_conn.read_parquet(f"{messy}/{name}.parquet")
        relation.filter("loaded_at < '2025-08-04 12:00:00'").create_view(name)
    baseline = fetch_export_by_key(baseline_conn)
    expected = []
    for key, row in fetch_export_by_key(connect_duckdb(messy)).items():
        changed_columns = ",".join(
            sorted(
                name
                for name in baseline.get(key, [])
                if baseline[key][name] != row[name]
            )
        )
        change_type = (
            "inserted"
            if key not in baseline
            else "updated" if changed_columns else "unchanged"
        )
        report_values = [
            row[name]
            for name in ("pdx", "list_diag_code", "list_procedure_code", "price")
        ]
        expected.append(
            (
                *key,
                change_type,
                changed_columns or None,
                *report_values,
                baseline.get(key, {}).get("price"),
            )
        )
    assert {row[2] for row in expected} == {"inserted", "updated", "unchanged"}

    stop_before_recording("publish")
    with pytest.raises(InterruptedError):
        repeatable.export_late_row_refresh(spark, messy, output_dir=out)
    resumed_df = repeatable.export_late_row_refresh(spark, messy, output_dir=out)
    assert collect_sorted_rows(resumed_df) == sort_rows(expected)
    assert_df_equal(
        ParquetExportStore(spark, out).read(),
        connect_duckdb(messy).sql(build_spec_sql("visit_export")),
    )

    files_before_rerun = list_data_files(f"{out}/period={DEFAULT_PERIOD.label}")
    rerun_df = repeatable.export_late_row_refresh(spark, messy, output_dir=out)
    assert set(collect_sorted_rows(rerun_df, "change_type")) == {("unchanged",)}
    assert list_data_files(f"{out}/period={DEFAULT_PERIOD.label}") == files_before_rerun
    run_log = RunLog(spark, f"{out}/_refresh/{DEFAULT_PERIOD.label}/000002/_steps")
    assert run_log.facts("compare")["changed_inputs"] == 0


def test_refresh_updates_export_written_by_another_job(spark, source, out):
    tables = make_clinic_tables()
    stamp = RunStamp(datetime(2025, 8, 2), "db", "v1")
    repeatable.visit_export(spark, source(**tables), stamp=stamp, output_dir=out)
    late_row = {
        "vn": "2",
        "vstdate": "2025-07-31",
        "sum_price": "5",
        "loaded_at": "2025-08-02",
    }
    tables["opitemrece"].append(late_row)
    refreshed_df = repeatable.export_late_row_refresh(
        spark, source(**tables), output_dir=out
    )
    assert collect_sorted_rows(
        refreshed_df, "hdc_date", "changed_columns", "price", "old_price"
    ) == [
        ("1", None, "56.03", "56.03"),
        ("2", "actualpay,count_drug_use,pay_price,price", "5.00", None),
    ]
