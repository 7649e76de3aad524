"""Resumable monthly backfill of the visit export."""

from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.period import MonthRange, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import RunStamp
from visitledger.plans.export.placement import FacilityShardStrategy
from visitledger.sources.export_store import ParquetExportStore
from visitledger.sources.run_log import RunLog
from visitledger.sources.tables import Source, Tables, has_repaired_keys, open_tables
from visitledger.sources.workspace import new_scratch_path

_OVERVIEW_COLUMNS = """
    hospcode start_date hdc_date stop_date date_serv pid hn insid cost price
    count_diag_use list_diag_code pdx list_procedure_code list_drug_name doctor_dm
""".split()


def list_months_with_visits(tables: Tables) -> list[Period]:
    """Return the calendar months with at least one visit, in chronological order."""
    months = tables["ovst"].select(F.trunc("vstdate", "month")).dropna().distinct()
    return [Period.month_of(month_start) for (month_start,) in sorted(months.collect())]


def monthly_export_backfill(
    spark: SparkSession,
    source: Source,
    *,
    stamp: RunStamp | None = None,
    loose_keys: bool = False,
    months_per_pass: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the export for every calendar month, resuming after an interruption.

    Each batch of months is built in one pass over the sources and then marked complete, so
    ``months_per_pass`` trades repeated scans against work lost on interruption. A restart skips
    completed months and overwrites partially written ones. See ``visit_export`` for ``stamp`` and
    ``loose_keys``. Returns the overview columns of all stored rows.
    """
    tables = open_tables(spark, source, loose_keys)
    stamp = stamp or RunStamp()
    get_facilities = cache(tables.facilities)
    uses_loose_keys = loose_keys or has_repaired_keys(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    store = ParquetExportStore(spark, output_dir)
    run_log = RunLog(spark, f"{output_dir}/_complete")

    completed = set(run_log.finished())
    for batch in _batch_pending_months(
        list_months_with_visits(tables), completed, months_per_pass
    ):
        months = MonthRange(batch[0].start, batch[-1].stop)
        shard_strategy = FacilityShardStrategy(tables.within("ovst", months))
        store.write(build_export(tables, months, stamp, shard_strategy), dealt=True)
        for month in batch:
            store.note_keys(month, get_facilities, uses_loose_keys)
            run_log.record(month.label, {"run_time": str(stamp.run_time)})
    return store.read().select(_OVERVIEW_COLUMNS)


def _batch_pending_months(
    months: list[Period], completed: set[str], batch_size: int
) -> Iterator[tuple[Period, ...]]:
    """Yield batches of up to ``batch_size`` pending months, never spanning a completed month."""
    for is_complete, group in groupby(months, lambda month: month.label in completed):
        if not is_complete:
            yield from batched(group, batch_size)
