"""Validate Parquet files against their declared schema. Footers are read on the executors."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitledger.operators.joins import union_by_name

MISSING = "missing"

# A sentinel for each type, greater than any value in the data.
_SENTINEL_DEFAULTS = {
    "string": "'\U0010ffff absent'",
    "int": "2147483629",
    "bigint": "9223372036854775783L",
    "date": "DATE '9999-12-29'",
    "decimal(15,3)": "999999999999.989BD",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-29 01:02:03'",
}
_FILE_ERRORS = ("CANNOT_MERGE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


class SchemaMismatch(ValueError):
    """A raw table is unreadable, is missing a declared column or has a column of the wrong type."""


def find_type_mismatches(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> dict[str, str]:
    """Map each mismatched column to its actual type, or to ``MISSING`` if no file has it."""
    try:
        actual_types = dict(
            spark.read.option("mergeSchema", True).parquet(*paths).dtypes
        )
    except (AnalysisException, Py4JJavaError) as error:
        if not any(error_class in str(error) for error_class in _FILE_ERRORS):
            raise
        raise SchemaMismatch(
            f"files under {paths[0]} are unreadable or differ in types"
        ) from error
    return {
        field.name: actual_type
        for field in schema
        if (actual_type := actual_types.get(field.name, MISSING))
        != field.dataType.simpleString()
    }


def find_missing_columns(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Return ``file_path`` and ``column`` for each declared column missing from a non-empty file.

    Spark would read a missing column as null, so each column gets a sentinel default and the scan
    filters on it. Predicate pushdown then skips complete files using their footer statistics.
    ``timestamp_ntz`` columns do not support this pushdown, so they are scanned separately.
    """
    sentinels = {
        field.name: _SENTINEL_DEFAULTS[field.dataType.simpleString()]
        for field in schema
    }
    sentinel_schema = StructType()
    for field in schema:
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
    df = spark.read.schema(sentinel_schema).parquet(*paths)

    def scan_for_sentinels(names: Sequence[str]) -> DataFrame:
        is_missing = {name: F.col(name) == F.expr(sentinels[name]) for name in names}
        missing_column = F.explode(
            F.array(*(F.when(is_missing[name], name) for name in names))
        )
        missing_df = df.filter(reduce(or_, is_missing.values()))
        return missing_df.select("_metadata.file_path", missing_column.alias("column"))

    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    other_columns = [name for name in schema.names if name not in timestamp_columns]
    return (
        union_by_name(
            scan_for_sentinels(names)
            for names in (other_columns, timestamp_columns)
            if names
        )
        .dropna()
        .distinct()
    )
