"""Validate the facilities' raw tables and write them partitioned by service month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import union_by_name
from visitledger.session import run_concurrently
from visitledger.sources.schema_check import (
    SchemaMismatch,
    find_missing_columns,
    find_type_mismatches,
)
from visitledger.sources.schemas import (
    FACILITY_TABLES,
    ROW_KEY,
    SCHEMAS,
    SERVICE_DATE_COLUMNS,
)
from visitledger.sources.tables import (
    LOADED,
    OUTCOME_COLUMN,
    SERVICE_MONTH_COLUMN,
    Tables,
    service_date,
    table_path,
)
from visitledger.sources.workspace import new_scratch_path, write_table


def check_schema(spark: SparkSession, raw_dir: str, table_name: str) -> None:
    """Raise on any missing or mistyped column. Without the citizen ID, nothing would be masked."""
    schema = SCHEMAS[table_name]
    paths = [table_path(raw_dir, table_name)]
    type_errors = [
        f"{column} should be {schema[column].dataType.simpleString()} but is {actual_type}"
        for column, actual_type in find_type_mismatches(spark, schema, paths).items()
    ]
    if type_errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(type_errors)}")
    if missing := find_missing_columns(spark, schema, paths).first():
        raise SchemaMismatch(
            f"{table_name}: {missing.column} is missing in {missing.file_path}"
        )


def with_load_outcome(table_name: str, df: DataFrame) -> DataFrame:
    """Add each row's ``outcome`` and, in dated tables, the ``service_month`` of loaded rows."""
    outcome = F.when(~all_non_empty(ROW_KEY[table_name]), "no_key")
    if table_name not in SERVICE_DATE_COLUMNS:
        return df.withColumn(OUTCOME_COLUMN, outcome.otherwise(LOADED))
    outcome = outcome.when(service_date(table_name).isNull(), "no_date").otherwise(
        LOADED
    )
    month = F.when(
        F.col(OUTCOME_COLUMN) == LOADED, format_month(service_date(table_name))
    ).otherwise("none")
    return df.withColumn(OUTCOME_COLUMN, outcome).withColumn(
        SERVICE_MONTH_COLUMN, month
    )


def source_load(
    spark: SparkSession, raw_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the raw tables into a typed store, quarantining rows without a key or service date.

    Nothing is written unless every file passes schema validation. Each table is then written in
    one pass without a shuffle: valid rows to ``outcome=loaded``, partitioned by month if dated, and
    invalid rows to the quarantine partitions ``outcome=no_key`` and ``outcome=no_date``. A rerun
    fully overwrites the tables. Downstream jobs use ``output_dir`` as their source; they read only
    the loaded rows and prune the month partitions they do not need.

    Returns the number of rows written per table, facility and outcome.
    """
    output_dir = output_dir or new_scratch_path(spark, "store")
    raw_tables = Tables.in_folder(spark, raw_dir)

    def load_table(table_name: str) -> DataFrame:
        df = with_load_outcome(table_name, raw_tables[table_name])
        partition_by = [
            column
            for column in (OUTCOME_COLUMN, SERVICE_MONTH_COLUMN)
            if column in df.columns
        ]
        stored = write_table(df, table_path(output_dir, table_name), partition_by)
        return stored.select(
            F.lit(table_name).alias("table_name"), "hospcode", OUTCOME_COLUMN
        )

    run_concurrently(
        spark,
        lambda table_name: check_schema(spark, raw_dir, table_name),
        FACILITY_TABLES,
    )
    written_rows = union_by_name(run_concurrently(spark, load_table, FACILITY_TABLES))
    return written_rows.groupBy("table_name", "hospcode", OUTCOME_COLUMN).agg(
        F.count("*").alias("n_rows")
    )
