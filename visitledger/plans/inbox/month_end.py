"""Run the end-to-end monthly hand-off as one restartable pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.handoff import write_manifest
from visitledger.plans.export.layout import RunStamp
from visitledger.plans.inbox.audit import summarise_gaps, explode_visit_services
from visitledger.plans.inbox.conform import conform, filter_accepted, with_outcome
from visitledger.plans.inbox.consolidate import repartition_by_month, newest_visits
from visitledger.sources.export_csv import with_row_numbers
from visitledger.sources.export_store import MAX_SHEET_ROWS, CsvExportStore
from visitledger.sources.run_log import LogRecord, RunLog
from visitledger.sources.schemas import EXPORT_COLUMNS
from visitledger.sources.tables import (
    OUTCOME_COLUMN,
    SERVICE_MONTH_COLUMN,
    Source,
    month_partition_filter,
    open_tables,
)
from visitledger.sources.workspace import new_scratch_path, read_table, write_table

# File ID assigned to the rows exported by this run.
INTERNAL_FILE_ID = 0


def month_end_run(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    stamp: RunStamp | None = None,
    loose_keys: bool = False,
    rows_per_file: int = MAX_SHEET_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export, deliver, load, conform, consolidate and audit one period.

    The delivered files are unioned with other facilities' exports and go through the same
    validation. Each stage writes its output under ``<output_dir>/<period>`` and logs its input and
    output row counts to ``_stages`` there. A restart skips completed stages. See
    ``export_handoff_files`` for the other options. Returns the period's audit per facility and service.
    """
    tables = open_tables(spark, source, loose_keys)
    run_dir = f"{output_dir or new_scratch_path(spark, 'month-end')}/{period.label}"
    run_log = RunLog(spark, f"{run_dir}/_stages")
    export_store = CsvExportStore(spark, f"{run_dir}/delivered", rows_per_file)

    def run_stage(
        name: str,
        input_df: DataFrame,
        output_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        def write_output() -> LogRecord:
            stored = write_table(output_df, f"{run_dir}/{name}", partition_by)
            return {"rows_in": input_df.count(), "rows_out": stored.count()}

        run_log.run_once(name, write_output)
        return read_table(spark, output_df.schema, f"{run_dir}/{name}")

    export = build_export(tables, period, stamp or RunStamp())
    exported = run_stage("exported", tables.within("ovst", period), export)

    def deliver_export() -> LogRecord:
        export_store.write(exported)
        return dict.fromkeys(["rows_in", "rows_out"], exported.count())

    # The files are parsed once. The manifest and all later stages use the loaded copy.
    run_log.run_once("delivered", deliver_export)
    loaded = run_stage("loaded", exported, export_store.read_lines(period))
    run_log.run_once(
        "manifest",
        lambda: {"files": write_manifest(export_store, period, loaded).count()},
    )

    columns = ["file_id", "row_no", *EXPORT_COLUMNS]
    internal_rows = with_row_numbers(loaded).withColumn(
        "file_id", F.lit(INTERNAL_FILE_ID).cast("long")
    )
    received = internal_rows.select(columns).union(
        tables["export_inbox"].select(columns)
    )
    conformed = run_stage(
        "conformed", received, with_outcome(conform(received)), [OUTCOME_COLUMN]
    )

    accepted = filter_accepted(conformed)
    latest_visits = repartition_by_month(newest_visits(accepted))
    central = run_stage("central", accepted, latest_visits, [SERVICE_MONTH_COLUMN])

    visits = central.filter(
        month_partition_filter(period) & period.covers(F.col("date_serv"))
    )
    services = run_stage(
        "service_visits", visits, explode_visit_services(visits), ["service"]
    )
    return run_stage(
        "audit", services, summarise_gaps(services, ["hospcode", "service"])
    )
