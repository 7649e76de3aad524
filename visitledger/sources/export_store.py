"""Export storage, partitioned by period and facility.

The partition columns are separate from the data columns, so every file contains all 44 columns in
order and facility codes are never inferred as numbers on read.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from visitledger.operators.ranking import add_row_numbers
from visitledger.period import Period
from visitledger.sources import files
from visitledger.sources.export_csv import CSV_OPTIONS, read_csv_lines
from visitledger.sources.run_log import Journal
from visitledger.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA, with_text_columns
from visitledger.sources.workspace import materialize, read_table

EXPORT_KEY = ["hospcode", "hdc_date"]
FACILITY_COLUMN = "facility"

# The spreadsheet row limit, excluding the header.
MAX_SHEET_ROWS = 1_048_575

# Returns the facilities in scope for a run. Called lazily because it may require a scan.
FacilityCodesProvider = Callable[[], Sequence[str]]

_PARTITION_COLUMNS = ("period", FACILITY_COLUMN)


class _BaseExportStore(ABC):
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def period_dir(self, period: Period) -> str:
        return f"{self.folder}/period={period.label}"

    def has(self, period: Period) -> bool:
        return files.exists(self.spark, self.period_dir(period))

    def facilities(self, period: Period) -> dict[str, str]:
        """Map each facility stored for the period to its partition directory."""
        parent = self.period_dir(period)
        names = files.list_names(self.spark, parent)
        return {unquote(name.partition("=")[2]): f"{parent}/{name}" for name in names}

    def write(self, export_df: DataFrame, *, dealt: bool = False) -> None:
        """Overwrite only the period and facility partitions present in ``export_df``.

        Rows are partitioned by the ``facility`` column if present, otherwise by ``hospcode``.
        Set ``dealt`` to skip the shuffle when each input partition already holds few facilities.
        """
        output_df = export_df.select(
            *EXPORT_COLUMNS,
            F.concat_ws("_", "start_date", "stop_date").alias("period"),
            F.col(_get_partition_column(export_df)).alias(FACILITY_COLUMN),
        )
        partitioned_df = output_df if dealt else self._distribute(output_df)
        sorted_df = partitioned_df.sortWithinPartitions(*_PARTITION_COLUMNS, "hdc_date")
        writer = self._writer(sorted_df).partitionBy(*_PARTITION_COLUMNS)
        writer.option("partitionOverwriteMode", "dynamic").save(
            self.folder, mode="overwrite"
        )

    def replace(
        self,
        export_df: DataFrame,
        period: Period,
        get_facilities: FacilityCodesProvider,
    ) -> None:
        """Replace the period's data with ``export_df`` for the facilities from ``get_facilities``.

        Unlike ``write``, this also empties the partition of a facility that had visits in an
        earlier run and has none now.
        """
        existing_dirs = self.facilities(period)
        if not existing_dirs:
            self.write(export_df)
            return
        export_df = materialize(export_df, "export")
        self.write(export_df)
        active_codes = {
            code
            for (code,) in export_df.select(_get_partition_column(export_df))
            .distinct()
            .collect()
        }
        empty_df = read_table(self.spark, EXPORT_SCHEMA)
        for code in existing_dirs.keys() & set(get_facilities()) - active_codes:
            self._writer(empty_df).save(existing_dirs[code], mode="overwrite")

    @abstractmethod
    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition the rows across write tasks."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for the store's file format."""


class ParquetExportStore(_BaseExportStore):
    """Parquet exports. A large facility is written by many tasks, a small one as a single file."""

    def read(
        self, period: Period | None = None, facilities: Sequence[str] | None = None
    ) -> DataFrame:
        return self.read_by_folder(period, facilities).drop(FACILITY_COLUMN)

    def read_by_folder(
        self, period: Period | None, facilities: Sequence[str] | None
    ) -> DataFrame:
        """Read the ``facility`` partition column followed by the 44 export columns."""
        if period is None:
            paths = [self.folder] if files.exists(self.spark, self.folder) else []
        else:
            paths = [self.period_dir(period)] if self.has(period) else []
        df = read_table(
            self.spark, with_text_columns(EXPORT_SCHEMA, *_PARTITION_COLUMNS), *paths
        )
        if facilities is not None:
            df = df.filter(F.col(FACILITY_COLUMN).isin(list(facilities)))
        return df.select(FACILITY_COLUMN, *EXPORT_COLUMNS)

    def loose_facilities(self, period: Period) -> list[str]:
        """Return the facilities whose export was built with repaired or normalised join keys."""
        return (self._key_notes(period).last() or {"loose": []})["loose"]

    def note_keys(
        self, period: Period, get_facilities: FacilityCodesProvider, loose_keys: bool
    ) -> None:
        """Record the key matching mode of these facilities so that a refresh uses the same one."""
        previous_codes = set(self.loose_facilities(period))
        if loose_keys or previous_codes:
            updated_codes = (
                previous_codes.union(get_facilities())
                if loose_keys
                else previous_codes.difference(get_facilities())
            )
            self._key_notes(period).add({"loose": sorted(updated_codes)})

    def _key_notes(self, period: Period) -> Journal:
        return Journal(self.spark, f"{self.folder}/_keys/{period.label}")

    def _distribute(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *_PARTITION_COLUMNS)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class CsvExportStore(_BaseExportStore):
    """CSV exports, sorted by visit number per facility and split into files of ``rows_per_file``.

    A facility's rows are sorted and numbered in parallel using range partitioning. Each file is
    then written by one task, so the work per task does not grow with facility size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int = MAX_SHEET_ROWS
    ) -> None:
        super().__init__(spark, folder)
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be positive")
        self._rows_per_file = rows_per_file

    def read_lines(self, period: Period) -> DataFrame:
        """Read the period's rows with their source file path and position."""
        paths = [self.period_dir(period)] if self.has(period) else []
        return read_csv_lines(self.spark, paths, check_header=True).drop("fault")

    def _distribute(self, df: DataFrame) -> DataFrame:
        # Every chunk but the last is full, so a task with several splits files on chunk boundaries.
        numbered_df = add_row_numbers(df, _PARTITION_COLUMNS, ["hdc_date"], "place")
        chunk_index = F.floor((F.col("place") - 1) / self._rows_per_file)
        return numbered_df.repartition(*_PARTITION_COLUMNS, chunk_index).drop("place")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("csv").options(
            **CSV_OPTIONS, header=True, lineSep="\n"
        )
        return writer.option("maxRecordsPerFile", self._rows_per_file)


def _get_partition_column(export_df: DataFrame) -> str:
    return FACILITY_COLUMN if FACILITY_COLUMN in export_df.columns else "hospcode"
