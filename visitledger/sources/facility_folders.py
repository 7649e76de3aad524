"""Read and validate per-facility folders, each with 19 tables at ``<folder>/<table>.parquet``.

Each table is read from all folders in one scan, so a single job covers any number of facilities.
The folder name is a placeholder for the facility code until the export is built.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitledger.operators.joins import union_by_name
from visitledger.session import run_concurrently
from visitledger.sources import files
from visitledger.sources.databases import DATABASE_TABLES
from visitledger.sources.schema_check import (
    MISSING,
    SchemaMismatch,
    find_missing_columns,
    find_type_mismatches,
)
from visitledger.sources.schemas import LOOKUP_COLUMNS, SCHEMAS
from visitledger.sources.tables import Tables, table_path

# A (folder name, error message) pair.
FolderError = tuple[str, str]


def get_facility_schema(table: str) -> StructType:
    """Return a table's facility-side schema, without the columns added by the central load."""
    if table in LOOKUP_COLUMNS:
        return StructType([SCHEMAS["lookups"][name] for name in LOOKUP_COLUMNS[table]])
    return StructType(
        [f for f in SCHEMAS[table] if f.name not in ("hospcode", "loaded_at")]
    )


def name_of(folder: str) -> str:
    return folder.rstrip("/").rpartition("/")[2]


def read_folders(spark: SparkSession, folders: Sequence[str]) -> Tables:
    """Read the folders into the central table schemas, using each folder name as ``hospcode``."""

    def read_facility_table(table: str) -> DataFrame:
        if not folders:
            return spark.range(0).select(F.lit("").alias("hospcode"))
        df = spark.read.schema(get_facility_schema(table)).parquet(
            *_table_paths(folders, table)
        )
        return df.withColumn(
            "hospcode", _extract_folder_name(F.col("_metadata.file_path"), table)
        )

    def build_central_table(name: str) -> DataFrame:
        source_tables = LOOKUP_COLUMNS if name == "lookups" else [name]
        tagged_dfs = (
            read_facility_table(table).withColumn("source_table", F.lit(table))
            for table in source_tables
        )
        return union_by_name(df.to(SCHEMAS[name]) for df in tagged_dfs)

    return Tables(build_central_table)


def validate_folders(spark: SparkSession, folders: Sequence[str]) -> dict[str, str]:
    """Return errors by folder name: missing or unreadable tables, missing or mistyped columns."""

    def find_missing_tables(folder: str) -> list[FolderError]:
        entries = files.list_names(spark, folder)
        missing_tables = [
            table for table in DATABASE_TABLES if f"{table}.parquet" not in entries
        ]
        return [
            (name_of(folder), f"table {table} is missing") for table in missing_tables
        ]

    table_errors = run_concurrently(spark, find_missing_tables, folders)
    complete_folders = [
        folder for folder, errors in zip(folders, table_errors) if not errors
    ]
    column_errors = run_concurrently(
        spark,
        lambda t: _find_column_errors(spark, complete_folders, t),
        DATABASE_TABLES,
    )
    reasons_by_folder = defaultdict(list)
    for name, reason in sorted(
        error for errors in table_errors + column_errors for error in errors
    ):
        reasons_by_folder[name].append(reason)
    return {name: "; ".join(reasons) for name, reasons in reasons_by_folder.items()}


def _find_column_errors(
    spark: SparkSession, folders: Sequence[str], table: str
) -> list[FolderError]:
    """Validate a table across all folders at once, bisecting on failure to find the invalid ones."""
    if not folders:
        return []
    schema = get_facility_schema(table)
    paths = _table_paths(folders, table)
    try:
        mismatches = find_type_mismatches(spark, schema, paths).items()
        reasons = [
            f"column {table}.{name} is {dtype}"
            for name, dtype in mismatches
            if dtype != MISSING
        ]
    except SchemaMismatch:
        reasons = [f"table {table} is unreadable"]

    if not reasons:
        folder_name = _extract_folder_name(F.col("file_path"), table)
        missing_df = (
            find_missing_columns(spark, schema, paths)
            .select(folder_name, "column")
            .distinct()
        )
        return [
            (name, f"column {table}.{column} is missing")
            for name, column in missing_df.collect()
        ]
    if len(folders) == 1:
        return [(name_of(folders[0]), reason) for reason in reasons]
    return _find_column_errors(spark, folders[::2], table) + _find_column_errors(
        spark, folders[1::2], table
    )


def _table_paths(folders: Sequence[str], table: str) -> list[str]:
    return [table_path(folder, table) for folder in folders]


def _extract_folder_name(file_path: Column, table: str) -> Column:
    encoded_name = F.regexp_extract(
        file_path, rf".*/([^/]+)/{table}\.parquet(?:/|$)", 1
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
