"""Column profiling and data quality reports for received exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.lists import SEPARATOR
from visitledger.functions.money import zero_if_null
from visitledger.functions.text import is_full_match
from visitledger.plans.inbox.conform import conform
from visitledger.sources.schemas import EXPORT_COLUMNS
from visitledger.sources.tables import Source, open_tables


def inbox_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact column statistics for sizing central tables and detecting spreadsheet corruption.

    Value counts for all 44 export columns are computed in one pass. The values themselves are not
    returned, since they may contain personal data.
    """
    cell, frequency = F.col("cell"), F.col("count")
    value_counts = (
        open_tables(spark, source)["export_inbox"]
        .unpivot([], EXPORT_COLUMNS, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    # Zero-count placeholders ensure every column is listed even when the inbox is empty.
    placeholders = spark.range(1).select(
        F.explode(F.lit(EXPORT_COLUMNS)), F.lit(None), F.lit(0)
    )

    def count_cells(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, frequency)))

    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            count_cells(cell.isNull()).alias("null_cells"),
            count_cells(cell == "").alias("empty_cells"),
            F.count(cell).alias("distinct_values"),
            F.max(F.length(cell)).alias("max_chars"),
            count_cells(is_full_match(cell, "[0-9]+")).alias("digit_cells"),
            count_cells(cell.contains("\n") | cell.contains("\r")).alias(
                "multiline_cells"
            ),
            F.max(F.nvl2(cell, frequency, F.lit(0))).alias("top_count"),
        )
    )


def inbox_problem_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count unparseable cells per received file and column, as feedback for the sender.

    ``rejected_rows`` counts the affected rows that were quarantined, and ``first_row_no`` points
    to the first affected row.
    """
    return (
        conform(open_tables(spark, source)["export_inbox"])
        .withColumn("column_name", F.explode(F.split("problems", SEPARATOR)))
        .groupBy("file_id", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("accepted")).alias("rejected_rows"),
            F.min("row_no").alias("first_row_no"),
        )
    )
