"""Tests that rerunning an incremental job after new data arrives matches a full recompute."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.messy import generate_messy_tables
from tests.support import assert_df_equal, connect_duckdb, write_tables
from visitledger import streaming
from visitledger.cli import JOBS
from visitledger.plans import repeatable
from visitledger.plans.inbox.consolidate import central_table
from visitledger.sources.export_store import ParquetExportStore
from visitledger.sqlspec import build_spec_sql

# Jobs that return a report, mapped to the SQL spec name and reader for their persisted table.
STATEFUL_JOBS = {
    "inbox_batch_upsert": ("stream_inbox_consolidate", central_table),
    "export_late_row_refresh": ("visit_export", ParquetExportStore),
}
INCREMENTAL_JOBS = [*STATEFUL_JOBS, "visit_version_history", *streaming.__all__]


def select_initial_rows(table_name, rows):
    """Select the initial load: omit one facility and cut off mid-month within an arrival-time tie.

    For tables with no arrival timestamp, such as screenings, drop every fifth row instead of a cutoff.
    """
    arrival_col = "received_at" if table_name == "export_inbox" else "loaded_at"
    rows = [row for row in rows if row["hospcode"] != "00002"]
    if arrival_col not in rows[0]:
        return [row for i, row in enumerate(rows) if i % 5]
    rows.sort(key=lambda row: row[arrival_col])
    tie_indices = (
        i
        for i in range(len(rows) // 2, len(rows))
        if rows[i][arrival_col] == rows[i - 1][arrival_col]
    )
    return rows[: next(tie_indices)]


@pytest.fixture(scope="module")
def reruns(spark, messy, tmp_path_factory):
    """Yield futures by job name. Jobs run concurrently because planning dominates on small inputs."""
    full_tables = generate_messy_tables(seed=1)
    initial_tables = {
        name: select_initial_rows(name, rows) for name, rows in full_tables.items()
    }
    batch_source_dir = write_tables(
        tmp_path_factory.mktemp("earlier"), **initial_tables
    )
    # Streaming jobs treat the drug catalogue and lookup tables as static.
    static_tables = {name: full_tables[name] for name in ("drugitems", "lookups")}
    stream_source_dir = write_tables(
        tmp_path_factory.mktemp("earlier"), **initial_tables | static_tables
    )

    def run_twice(name, output_dir):
        for source_dir in (
            stream_source_dir if name in streaming.__all__ else batch_source_dir,
            messy,
        ):
            result_df = getattr(repeatable, name, JOBS[name])(
                spark, source_dir, output_dir=output_dir
            )
        return (
            STATEFUL_JOBS[name][1](spark, output_dir).read()
            if name in STATEFUL_JOBS
            else result_df
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_twice, name, str(tmp_path_factory.mktemp(name)))
            for name in INCREMENTAL_JOBS
        }


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_run_matches_full_recompute(reruns, messy, name):
    expected = connect_duckdb(messy).sql(
        build_spec_sql(STATEFUL_JOBS[name][0] if name in STATEFUL_JOBS else name)
    )
    assert_df_equal(reruns[name].result().select(expected.columns), expected)
