import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_df_equal,
    connect_duckdb,
    collect_sorted_rows,
)
from visitledger import streaming
from visitledger.sources.versioned import VersionedTable
from visitledger.sqlspec import build_spec_sql
from visitledger.streaming.feeds import read_feed
from visitledger.streaming.uncoded_visits import start_uncoded_visit_alerts
from visitledger.streaming.visit_charges import (
    start_visit_charges,
    open_visit_charges_table,
)


@pytest.mark.parametrize("name", streaming.__all__)
def test_restart_after_mid_batch_failure(
    spark, messy, out, stop_before_recording, name
):
    job = getattr(streaming, name)
    # Interrupt two-table streams between the two commits, after their results have been written.
    second_table_dirs = {
        "stream_uncoded_visit_alerts": "pending/",
        "stream_visit_charges": "timeline/",
    }
    stop_before_recording(f"{second_table_dirs.get(name, '')}_commits/0000000001")
    with pytest.raises(StreamingQueryException):
        job(spark, messy, batches=2, output_dir=out)
    assert_df_equal(
        job(spark, messy, output_dir=out),
        connect_duckdb(messy).sql(build_spec_sql(name)),
    )

    if name == "stream_inbox_consolidate":
        rejected = (
            connect_duckdb(messy)
            .sql(build_spec_sql("inbox_conform"))
            .filter("NOT accepted")
        )
        columns = ["file_id", "row_no", "problems"]
        quarantine_df = spark.read.parquet(f"{out}/quarantine")
        assert_df_equal(quarantine_df.select(columns), rejected.select(*columns))


def test_restart_after_batch_is_committed_but_not_checkpointed(
    spark, messy, out, monkeypatch
):
    original_append = VersionedTable.append

    def append_then_fail(table, batch_id, df):
        original_append(table, batch_id, df)
        monkeypatch.undo()
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(VersionedTable, "append", append_then_fail)
    with pytest.raises(StreamingQueryException):
        streaming.stream_drug_spend(spark, messy, output_dir=out)
    resumed_df = streaming.stream_drug_spend(spark, messy, output_dir=out)
    assert_df_equal(
        resumed_df, connect_duckdb(messy).sql(build_spec_sql("stream_drug_spend"))
    )


def test_charges_join_to_visits_regardless_of_arrival_order(
    spark, messy, out, tmp_path
):
    conn = connect_duckdb(messy)
    for part in range(3):
        feeds = []
        for name in ("ovst", "opitemrece"):
            (tmp_path / name).mkdir(exist_ok=True)
            rows = conn.sql(f"FROM {name} QUALIFY row_number() OVER () % 3 = {part}")
            rows.write_parquet(str(tmp_path / name / f"{part}.parquet"))
            feeds.append(read_feed(spark, name, str(tmp_path / name)))
        start_visit_charges(*feeds, out).awaitTermination()
    result_df = open_visit_charges_table(spark, out).read()
    assert_df_equal(result_df, conn.sql(build_spec_sql("stream_visit_charges")))


def make_visit(vn, day):
    return {"vn": vn, "loaded_at": f"2025-07-{day:02d}"}


def make_diagnosis(vn, day):
    return make_visit(vn, day) | {"icd10": "I10", "diagtype": "1"}


def test_out_of_order_feed_fails_alert_stream(spark, out, tmp_path):
    def process_batch(batch_number, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{batch_number}.parquet",
            )
        feeds = [read_feed(spark, name, str(tmp_path / name)) for name in tables]
        start_uncoded_visit_alerts(*feeds, out).awaitTermination()

    process_batch(1, ovst=[make_visit("1", 20)], ovstdiag=[make_diagnosis("1", 20)])
    with pytest.raises(StreamingQueryException, match="FeedOutOfOrder"):
        process_batch(2, ovst=[make_visit("2", 1)], ovstdiag=[])


def test_rerun_fails_when_backdated_diagnosis_invalidates_alert(spark, source, out):
    def run_alerts(*diagnoses):
        source_dir = source(
            ovst=[make_visit("1", 1), make_visit("2", 20)], ovstdiag=diagnoses
        )
        return streaming.stream_uncoded_visit_alerts(
            spark, source_dir, batches=1, output_dir=out
        )

    assert collect_sorted_rows(run_alerts(make_diagnosis("2", 20)), "vn") == [("1",)]
    with pytest.raises(StreamingQueryException, match="FeedOutOfOrder"):
        run_alerts(make_diagnosis("2", 20), make_diagnosis("1", 2))
