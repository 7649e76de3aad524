"""The CSV dialect of export files.

The format is spreadsheet-compatible: UTF-8, comma-delimited, with quotes doubled inside quoted
fields. Null is written as an empty field and the empty string as ``""``, so both display as blank
but remain distinct after a round trip.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup
from visitledger.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA, with_text_columns
from visitledger.sources.workspace import materialize

CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRONG_HEADER = "wrong_header"
WRONG_CELL_COUNT = "wrong_cell_count"


def read_csv_lines(
    spark: SparkSession, paths: Sequence[str], *, check_header: bool
) -> DataFrame:
    """Read export files into ``file_path``, ``position``, ``fault`` and the 44 string columns.

    With ``check_header``, an invalid header fails the read. Otherwise the header is returned as the
    file's first row for the caller to validate. ``fault`` flags rows without exactly 44 fields.

    Fields may contain line breaks, so Spark does not split the files. ``position`` is therefore
    consecutive within a file, though each file starts at a different offset.
    """
    lines = (
        spark.read.schema(with_text_columns(EXPORT_SCHEMA, "_misfit"))
        .options(
            **CSV_OPTIONS,
            header=check_header,
            enforceSchema=False,
            multiLine=True,
            recursiveFileLookup=True,
            columnNameOfCorruptRecord="_misfit",
            # Spark also reads "" as null unless nullValue is set. Use a sentinel no field contains.
            nullValue=uuid.uuid4().hex,
        )
        .csv(list(paths))
    )
    return lines.select(
        F.col("_metadata.file_path"),
        F.monotonically_increasing_id().alias("position"),
        F.when(F.col("_misfit").isNotNull(), WRONG_CELL_COUNT).alias("fault"),
        *EXPORT_COLUMNS,
    )


def with_row_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` per file. The ``position`` column must already be materialized."""
    start_positions = lines.groupBy("file_path").agg(F.min("position").alias("_start"))
    joined_df = join_lookup(
        lines, materialize(start_positions, "file-starts"), ["file_path"], "inner"
    )
    row_no = (F.col("position") - F.col("_start") + 1).cast("int")
    return joined_df.withColumn("row_no", row_no).drop("_start")
