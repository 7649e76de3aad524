"""Load the exports that facilities upload to the drop folder into one staging table.

Each upload is stored in a ``file_id=<number>`` directory, under any file name. Loads are
idempotent and atomic per file: a file is either loaded in full or rejected in full.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitledger.functions.cells import total_chars
from visitledger.functions.money import zero_if_null
from visitledger.operators.joins import join_lookup
from visitledger.sources.export_csv import WRONG_HEADER, read_csv_lines
from visitledger.sources.run_log import RunLog
from visitledger.sources.schemas import EXPORT_COLUMNS, SCHEMAS
from visitledger.sources.tables import table_path
from visitledger.sources.workbooks import (
    NO_XLS_READER,
    read_workbook_lines,
    workbook_lines,
)
from visitledger.sources.workspace import (
    materialize,
    new_scratch_path,
    read_table,
    write_table,
)

LineReader = Callable[[SparkSession, Sequence[str]], DataFrame]

_FILE_ID_PATTERN = "/file_id=(-?[0-9]+)/[^/]+$"
_WORKBOOK_UPLOADS_SCHEMA = "file_id long, received_at timestamp_ntz, content binary"
_UPLOAD_KEY = ["file_path", "received_at"]
_COUNT_COLUMNS = ["n_rows", "header_rows", "empty_rows", "staged_rows", "staged_chars"]
_LEDGER_SCHEMA = (
    "file_path string, file_id long, received_at timestamp_ntz, fault string, "
    "n_rows long, header_rows long, empty_rows long, staged_rows long, staged_chars long"
)


class StagingArea:
    """Stores staged rows with the ``export_inbox`` schema and a ledger of processed files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._log = RunLog(spark, f"{folder}/_batches")

    def rows(self) -> DataFrame:
        return self._read("rows", SCHEMAS["export_inbox"])

    def ledger(self) -> DataFrame:
        """Return one row per processed file. ``fault`` is the rejection reason, or null if loaded."""
        entries = self._read("ledger", _LEDGER_SCHEMA)
        processed = entries.filter(~_is_missing_xls_reader())
        pending_retry = (
            entries.filter(_is_missing_xls_reader())
            .distinct()
            .join(processed, _UPLOAD_KEY, "left_anti")
        )
        return processed.unionByName(pending_retry)

    def loaded_files(self) -> DataFrame:
        """Return the total, repeated header, empty and staged row counts for each loaded file."""
        return (
            self.ledger()
            .filter(F.col("fault").isNull())
            .select("file_id", *_COUNT_COLUMNS)
        )

    def load(
        self,
        drop_dir: str,
        glob_pattern: str,
        read_lines: LineReader,
        files_per_batch: int,
    ) -> None:
        """Stage the uploads that match ``glob_pattern`` and are not in the ledger yet."""
        listing = self._spark.read.format("binaryFile")
        listing = listing.options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern
        ).load(drop_dir)
        discovered_files = listing.select(
            "path",
            "_metadata.file_path",
            F.regexp_extract("path", _FILE_ID_PATTERN, 1)
            .try_cast("long")
            .alias("file_id"),
            F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        )
        uploads = materialize(self._new_uploads(discovered_files), "uploads")
        paths = (
            path for (path,) in uploads.select("path").orderBy("path").toLocalIterator()
        )
        for batch in batched(paths, files_per_batch):
            escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in batch]
            lines = materialize(read_lines(self._spark, escaped_paths), "lines")
            self._stage(
                uploads.filter(F.col("path").between(batch[0], batch[-1])), lines
            )

    def load_table(self, workbooks: DataFrame) -> None:
        """Stage new workbooks from a DataFrame of ``file_id``, ``received_at`` and ``content``."""
        workbook_files = workbooks.withColumn(
            "file_path", F.concat(F.lit("file_id="), "file_id")
        )
        uploads = materialize(
            self._new_uploads(workbook_files.drop("content")), "uploads"
        )
        new_workbooks = join_lookup(workbook_files, uploads, ["file_path"], "left_semi")
        self._stage(uploads, materialize(workbook_lines(new_workbooks), "lines"))

    def _new_uploads(self, discovered_files: DataFrame) -> DataFrame:
        """Return unprocessed files, plus rejected ones that were re-uploaded or only lacked a reader."""
        ledger = self._read("ledger", _LEDGER_SCHEMA).filter(~_is_missing_xls_reader())
        loaded = ledger.filter(F.col("fault").isNull())
        new_files = discovered_files.join(loaded, "file_path", "left_anti").join(
            ledger, _UPLOAD_KEY, "left_anti"
        )

        file_id_counts = (
            new_files.select("file_id")
            .union(loaded.select("file_id"))
            .groupBy("file_id")
            .count()
        )
        id_error = F.when(F.col("file_id").isNull(), "no_file_id").when(
            F.col("count") > 1, "repeated_file_id"
        )
        return (
            new_files.join(file_id_counts, "file_id", "left")
            .withColumn("id_fault", id_error)
            .drop("count")
        )

    def _stage(self, uploads: DataFrame, lines: DataFrame) -> None:
        batch_id = f"{len(self._log.finished()):08d}"
        char_count = total_chars(EXPORT_COLUMNS)
        is_repeated_header = F.col("hdc_date").eqNullSafe("hdc_date")
        is_data_row = ~is_repeated_header & (char_count > 0)

        validation_results = materialize(_validate_files(uploads, lines), "uploads")
        valid_files = validation_results.filter(F.col("fault").isNull()).drop("fault")
        body_rows = (
            join_lookup(lines, valid_files, ["file_path"], "inner")
            .withColumn(
                "row_no", (F.col("position") - F.col("header_position")).cast("int")
            )
            .filter(F.col("row_no") > 0)
        )
        counts = body_rows.groupBy("file_path").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_repeated_header).alias("header_rows"),
            F.count_if(char_count == 0).alias("empty_rows"),
            F.count_if(is_data_row).alias("staged_rows"),
            F.sum(F.when(is_data_row, char_count)).alias("staged_chars"),
        )
        ledger = validation_results.join(counts, "file_path", "left")
        ledger = ledger.withColumns(
            {name: zero_if_null(name) for name in _COUNT_COLUMNS}
        )

        staged_rows = body_rows.filter(is_data_row).select(
            SCHEMAS["export_inbox"].names
        )
        write_table(staged_rows, f"{self._folder}/rows/{batch_id}")
        write_table(ledger, f"{self._folder}/ledger/{batch_id}")
        self._log.record(batch_id, {})

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read committed batches only. A partially written batch is overwritten by the next load."""
        paths = (
            f"{self._folder}/{table}/{batch_id}" for batch_id in self._log.finished()
        )
        return read_table(self._spark, schema, *paths)


def load_csv_uploads(
    spark: SparkSession,
    drop_dir: str,
    *,
    output_dir: str,
    files_per_batch: int = 20_000,
) -> DataFrame:
    """Load each CSV file in the drop folder into the staging table exactly once.

    Cell values are preserved verbatim. Repeated header rows and empty rows are counted and
    dropped. Files with an unexpected header or field count are rejected. Returns the counts for
    every file loaded so far.
    """
    staging = StagingArea(spark, output_dir)
    read_lines = partial(read_csv_lines, check_header=False)
    staging.load(drop_dir, "*.{csv,CSV}", read_lines, files_per_batch)
    return staging.loaded_files()


def load_workbook_uploads(
    spark: SparkSession,
    drop_dir: str,
    *,
    output_dir: str,
    files_per_batch: int = 20_000,
) -> DataFrame:
    """Load the drop folder's workbooks into the staging table, using the same rules as for CSV.

    All sheets are read, and columns are matched by name. Corrupt workbooks are rejected. If
    ``xlrd`` is not installed, ``.xls`` files are also rejected, but are retried on every run.
    """
    staging = StagingArea(spark, output_dir)
    staging.load(
        drop_dir, "*.{xlsx,xls,XLSX,XLS}", read_workbook_lines, files_per_batch
    )
    return staging.loaded_files()


def workbook_table_load(
    spark: SparkSession, folder: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage the workbooks that an upload portal stores in the ``workbook_uploads`` table.

    Follows the rules of ``load_workbook_uploads``. The format is detected from a file's content,
    not its name. Returns the counts for every file, with the ``fault`` of each rejected file.
    """
    staging = StagingArea(spark, output_dir or new_scratch_path(spark, "staging"))
    staging.load_table(
        read_table(
            spark, _WORKBOOK_UPLOADS_SCHEMA, table_path(folder, "workbook_uploads")
        )
    )
    return staging.ledger().select("file_id", "fault", *_COUNT_COLUMNS)


def _is_missing_xls_reader() -> Column:
    return F.col("fault").eqNullSafe(NO_XLS_READER)


def _validate_files(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's header position and its rejection reason (``fault``), if any."""
    # Spreadsheets may put a byte order mark before the header.
    cells = F.array(F.replace(EXPORT_COLUMNS[0], F.lit("\ufeff")), *EXPORT_COLUMNS[1:])
    is_header = cells == F.lit(EXPORT_COLUMNS)
    # min() on a string column would make Spark sort all of a task's lines. Pre-aggregate with only
    # numeric aggregates, which allows a hash aggregation with one entry per file and fault.
    first_positions = lines.groupBy("file_path", "fault").agg(
        F.min("position").alias("first_line"),
        F.min(F.when(is_header, F.col("position"))).alias("first_header"),
    )
    file_checks = first_positions.groupBy("file_path").agg(
        F.min("first_line").alias("header_position"),
        (F.min("first_header") == F.min("first_line")).alias("header_fits"),
        F.min("fault").alias("line_fault"),
    )
    header_error = F.when(~F.col("header_fits").eqNullSafe(True), WRONG_HEADER)
    rejection_reason = F.coalesce("id_fault", "line_fault", header_error)
    return uploads.join(file_checks, "file_path", "left").select(
        "file_path",
        "file_id",
        "received_at",
        rejection_reason.alias("fault"),
        "header_position",
    )
