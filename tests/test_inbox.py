import pytest

from tests.support import (
    assert_df_equal,
    connect_duckdb,
    list_data_files,
    collect_sorted_rows,
)
from visitledger.period import DEFAULT_PERIOD
from visitledger.plans import inbox, repeatable
from visitledger.plans.inbox.consolidate import central_table
from visitledger.sources.run_log import RunLog
from visitledger.sqlspec import build_spec_sql


def test_quarantine_preserves_raw_values(spark, messy, out):
    inbox.inbox_conform(spark, messy, output_dir=out)
    quarantined_df = spark.read.parquet(f"{out}/conformed/outcome=quarantined")
    expected_sql = f"""
        SELECT * EXCLUDE (received_at) FROM export_inbox
        SEMI JOIN (FROM ({build_spec_sql("inbox_conform")}) WHERE NOT accepted) USING (file_id, row_no)
    """
    assert_df_equal(
        quarantined_df.select("file_id", "row_no", "raw.*"),
        connect_duckdb(messy).sql(expected_sql),
    )


def test_upsert_resumes_and_keeps_latest_records(
    spark, messy, out, stop_before_recording
):
    conn = connect_duckdb(messy)
    stop_before_recording("_commits/0000000001")
    with pytest.raises(InterruptedError):
        inbox.inbox_batch_upsert(spark, messy, output_dir=out)
    assert central_table(spark, out).next_batch == 1

    inbox.inbox_batch_upsert(spark, messy, output_dir=out)
    files_before_replay = list_data_files(out)
    replayed_df = inbox.inbox_batch_upsert(spark, messy, output_dir=out)
    assert list_data_files(out) == files_before_replay
    assert_df_equal(replayed_df, conn.sql(build_spec_sql("inbox_batch_upsert")))

    latest_records = conn.sql(build_spec_sql("stream_inbox_consolidate"))
    assert_df_equal(
        central_table(spark, out).read().select(latest_records.columns), latest_records
    )


def test_month_end_resumes_and_audits_all_rows(
    spark, messy, out, stop_before_recording
):
    run_dir = f"{out}/{DEFAULT_PERIOD.label}"
    stop_before_recording("central")
    with pytest.raises(InterruptedError):
        repeatable.month_end_run(spark, messy, output_dir=out)
    completed_stage_files = list_data_files(f"{run_dir}/delivered") + list_data_files(
        f"{run_dir}/conformed"
    )
    audit_df = repeatable.month_end_run(spark, messy, output_dir=out)
    assert (
        list_data_files(f"{run_dir}/delivered")
        + list_data_files(f"{run_dir}/conformed")
        == completed_stage_files
    )

    # The SQL needs (file_id, row_no) to be unique, so each delivered file gets its own range of 1,000 row numbers.
    conn = connect_duckdb(messy)
    conn.sql(f"""
        CREATE TABLE combined AS FROM export_inbox UNION ALL BY NAME
        SELECT *, 0 AS file_id, 1000 * hospcode::INT
               + row_number() OVER (PARTITION BY hospcode ORDER BY hdc_date) AS row_no
        FROM ({build_spec_sql("visit_export")});
        CREATE OR REPLACE VIEW export_inbox AS FROM combined
    """)
    expected = conn.sql(build_spec_sql("service_audit")).filter(
        "service_month = '2025-07'"
    )
    assert_df_equal(audit_df, expected.select(*audit_df.columns))

    lineage_columns = ["hospcode", "vn", "file_id", "row_no"]
    latest_records = conn.sql(build_spec_sql("inbox_consolidate")).select(
        ", ".join(lineage_columns) + " % 1000"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{run_dir}/central"), *lineage_columns
    ) == sorted(latest_records.fetchall())

    run_log = RunLog(spark, f"{run_dir}/_stages")
    received_count = len(conn.table("combined"))
    assert run_log.facts("conformed") == {
        "rows_in": received_count,
        "rows_out": received_count,
    }
    assert (
        run_log.facts("loaded")["rows_out"]
        == run_log.facts("delivered")["rows_out"]
        > 0
    )
