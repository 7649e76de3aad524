"""The central visit table, updated incrementally as export files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitledger.plans.inbox.conform import conform, filter_accepted, filter_rejected
from visitledger.plans.inbox.consolidate import central_table, newest_visits
from visitledger.sources.schemas import SCHEMAS, VISIT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import new_scratch_path, write_table
from visitledger.streaming.feeds import DEFAULT_BATCHES, replay, start


def start_inbox_consolidate(
    inbox_rows: DataFrame, output_dir: str, *, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges received export rows into the central table.

    Each batch appends its latest row per visit without reading the table. Retries are idempotent:
    a replayed batch overwrites its own quarantine directory and is appended at most once.
    """
    table = central_table(inbox_rows.sparkSession, output_dir, writer="stream")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        write_table(
            filter_rejected(batch_df), f"{output_dir}/quarantine/batch={batch_id}"
        )
        table.append(batch_id, newest_visits(filter_accepted(batch_df)))

    return start(
        conform(inbox_rows).writeStream.foreachBatch(merge_batch),
        output_dir,
        trigger_interval,
    )


def stream_inbox_consolidate(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the received exports into the central table, and quarantine malformed rows.

    An older export never overwrites a newer one, so arrival order does not matter.
    """
    output_dir = output_dir or new_scratch_path(spark, "central")
    columns = SCHEMAS["export_inbox"].names
    inbox_rows = replay(
        open_tables(spark, source), "export_inbox", columns, output_dir, batches
    )
    start_inbox_consolidate(inbox_rows, output_dir).awaitTermination()
    output_columns = [
        "file_id",
        "row_no",
        "export_stamp",
        "date_serv",
        "pid",
        "price",
        "count_diag_use",
    ]
    return central_table(spark, output_dir).read().select(*VISIT_KEY, *output_columns)
