from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import list_data_files, collect_sorted_rows
from visitledger.sources.run_log import Journal, RunLog
from visitledger.sources.versioned import VersionedTable, last_write_wins
from visitledger.sources.workspace import materialize, get_scratch_root


@pytest.fixture
def table(spark, out):
    schema = "key int, month string"
    merge_fn = last_write_wins(["key"])
    return lambda **options: VersionedTable(spark, out, schema, merge_fn, **options)


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values} t(key, month)")


def test_single_row_batch_writes_only_one_row(spark, table, rows, out):
    table().append(
        0, spark.range(100_000).selectExpr("int(id) AS key", "'06' AS month")
    )
    existing_files = list_data_files(out)
    table().append(1, rows("(1, '05')"))
    new_files = [file for file in list_data_files(out) if file not in existing_files]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    assert collect_sorted_rows(table().read().groupBy("month").count()) == [
        ("05", 1),
        ("06", 99_999),
    ]


def test_compaction_keeps_latest_row_per_key(table, rows):
    for batch_id in range(10):
        table().append(batch_id, rows(f"({batch_id % 3}, '{9 - batch_id}')"))
    assert collect_sorted_rows(table().read()) == [(0, "0"), (1, "2"), (2, "1")]
    assert len(table().superseded_folders()) == 8


def test_uncommitted_and_replayed_batches_leave_table_unchanged(
    table, rows, stop_before_recording
):
    table().append(0, rows("(1, '06')"))
    stop_before_recording("0000000001")
    with pytest.raises(InterruptedError):
        table().append(1, rows("(2, '06'), (9, '09')"))
    assert collect_sorted_rows(table().read()) == [(1, "06")]

    table().append(1, rows("(2, '06')"))
    table().append(0, rows("(5, '06')"))
    table(writer="another").append(0, rows("(3, '06')"))
    assert collect_sorted_rows(table().read()) == [(1, "06"), (2, "06"), (3, "06")]


def test_journal_returns_latest_record(spark, out):
    for i in range(10):
        journal = Journal(spark, out)
        assert (len(journal), journal.last()) == (i, {"n": i - 1} if i else None)
        journal.add({"n": i})


def test_completed_step_is_not_rerun_or_recorded_twice(spark, out):
    assert RunLog(spark, out).run_once("step", lambda: {"rows": 3}) == {"rows": 3}
    assert RunLog(spark, out).run_once("step", pytest.fail) == {"rows": 3}
    with pytest.raises(FileExistsError):
        RunLog(spark, out).record("step", {})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_falls_back_to_warehouse_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/w"}
    )
    assert get_scratch_root(session) == "hdfs:/w/scratch"
