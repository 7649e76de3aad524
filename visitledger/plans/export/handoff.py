"""Deliver the export as spreadsheet-compatible CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.cells import count_cells_equal_to, total_chars
from visitledger.functions.money import EXPORT_AMOUNT_TYPE, EXPORT_TOTAL_TYPE, total
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import RunStamp
from visitledger.sources.export_csv import CSV_OPTIONS
from visitledger.sources.export_store import MAX_SHEET_ROWS, CsvExportStore
from visitledger.sources.schemas import EXPORT_COLUMNS
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize, new_scratch_path


def compute_control_totals(csv_rows: DataFrame) -> DataFrame:
    """Compute per-file control totals that let recipients verify completeness."""
    totals = csv_rows.groupBy("hospcode", "file_path").agg(
        F.count("*").alias("n_rows"),
        F.min_by("hdc_date", "position").alias("first_vn"),
        F.max_by("hdc_date", "position").alias("last_vn"),
        F.sum(count_cells_equal_to(EXPORT_COLUMNS, None)).alias("null_cells"),
        F.sum(count_cells_equal_to(EXPORT_COLUMNS, "")).alias("empty_cells"),
        F.sum(total_chars(EXPORT_COLUMNS)).alias("total_chars"),
        total(F.col("price").cast(EXPORT_AMOUNT_TYPE), EXPORT_TOTAL_TYPE).alias(
            "total_price"
        ),
    )
    return totals.select(
        "hospcode",
        F.row_number()
        .over(Window.partitionBy("hospcode").orderBy("first_vn"))
        .alias("part_no"),
        F.substring_index("file_path", "/", -2).alias("file_name"),
        *totals.columns[2:],
    )


def write_manifest(
    store: CsvExportStore, period: Period, csv_rows: DataFrame
) -> DataFrame:
    """Write control totals for ``csv_rows`` next to the period's files they were read from."""
    manifest = materialize(compute_control_totals(csv_rows), "manifest")
    writer = manifest.write.options(**CSV_OPTIONS, header=True)
    writer.csv(f"{store.period_dir(period)}/_manifest", mode="overwrite")
    return manifest


def export_handoff_files(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    facilities: Sequence[str] | None = None,
    stamp: RunStamp | None = None,
    loose_keys: bool = False,
    rows_per_file: int = MAX_SHEET_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each facility's export as one CSV file, with a manifest of control totals.

    A facility with more than ``rows_per_file`` visits is split into part files, ordered by visit
    number and numbered in the manifest. The manifest is computed by reading the files back, lists
    every file for the period, and is written alongside them. A rerun overwrites all part files for
    its facilities. See ``visit_export`` for ``stamp`` and ``loose_keys``. Returns the manifest.
    """
    tables = open_tables(spark, source, loose_keys).of_facilities(facilities)
    store = CsvExportStore(
        spark, output_dir or new_scratch_path(spark, "handoff"), rows_per_file
    )
    export = build_export(tables, period, stamp or RunStamp())
    store.replace(export, period, lambda: facilities or tables.facilities())
    return write_manifest(store, period, store.read_lines(period))
