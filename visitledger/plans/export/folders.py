"""Build the export directly from facility folders, without a central load step."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import RunStamp
from visitledger.sources.export_store import FACILITY_COLUMN, ParquetExportStore
from visitledger.sources.facility_folders import validate_folders, name_of, read_folders
from visitledger.sources.run_log import Journal
from visitledger.sources.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)


def export_facility_folders(
    spark: SparkSession,
    folders: Sequence[str],
    *,
    period: Period = DEFAULT_PERIOD,
    stamp: RunStamp | None = None,
    loose_keys: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one or more folders, each containing a facility's 19 tables as ``<table>.parquet``.

    ``hospcode`` is taken from the folder's ``opdconfig`` without validation, and is null if missing.
    Output is partitioned by folder name, so folders with the same code do not collide.

    A folder fails if a table is missing, if a column has the wrong type or is missing from a
    non-empty file, or if ``opdconfig`` has multiple rows. The remaining folders are still exported,
    and ``get_failed_folders`` reports the failure reasons. Returns the stored rows of the
    successful folders, with the folder name in a leading ``source_id`` column.
    """
    if len(set(map(name_of, folders))) < len(folders):
        raise ValueError("the folders must have different names")
    output_dir = output_dir or new_scratch_path(spark, "folder-export")
    failures = validate_folders(spark, folders)
    tables = read_folders(
        spark, [folder for folder in folders if name_of(folder) not in failures]
    )
    if loose_keys:
        tables = tables.with_loose_keys()

    config_by_folder = tables.lookup("opdconfig").groupBy(
        F.col("hospcode").alias(FACILITY_COLUMN)
    )
    codes = config_by_folder.agg(
        F.min("hospitalcode").alias("hospcode"), F.count("*").alias("n_rows")
    )
    codes = materialize(codes, "configured-codes")
    for name, _, n_rows in codes.filter(F.col("n_rows") > 1).collect():
        failures[name] = f"opdconfig has {n_rows} rows"
    for name, reason in sorted(failures.items()):
        logger.warning("folder %s failed: %s", name, reason)

    export = build_export(tables, period, stamp or RunStamp())
    valid_rows = export.withColumnRenamed("hospcode", FACILITY_COLUMN).filter(
        ~F.col(FACILITY_COLUMN).isin(*failures)
    )
    succeeded = [name for name in map(name_of, folders) if name not in failures]
    store = ParquetExportStore(spark, output_dir)
    store.replace(
        join_lookup(valid_rows, codes, [FACILITY_COLUMN]), period, lambda: succeeded
    )
    _open_failure_journal(spark, output_dir, period).add(failures)
    return store.read_by_folder(period, succeeded).withColumnRenamed(
        FACILITY_COLUMN, "source_id"
    )


def get_failed_folders(
    spark: SparkSession, output_dir: str, period: Period
) -> dict[str, str]:
    """Return failure reasons by folder name for the period's latest run."""
    return _open_failure_journal(spark, output_dir, period).last() or {}


def _open_failure_journal(
    spark: SparkSession, output_dir: str, period: Period
) -> Journal:
    return Journal(spark, f"{output_dir}/_failed/{period.label}")
