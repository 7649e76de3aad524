"""Exact order statistics that never sort a whole group in one task.

Rows are first counted per distinct value, which collapses ties into one row. The values are then
split into narrow buckets. A running total is the sum of the preceding buckets, of which there are
few, plus the cumulative sum within the current bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup
from visitledger.sources.workspace import materialize

# A bucket spans 0.4% of its value, so all 38-digit decimals fit into 45,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def with_running_totals(
    histogram: DataFrame, keys: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``running_<m>`` and group total ``overall_<m>`` per measure.

    ``histogram`` has one row per key and numeric ``order_by`` value. Neither may be null.
    """
    value = order_by.cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = histogram.withColumn("_band", bucket)

    key_window = Window.partitionBy(*keys)
    bucket_totals = bucketed.groupBy(*keys, "_band").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    offsets = bucket_totals.select(
        *keys,
        "_band",
        *(
            (F.sum(m).over(key_window.orderBy("_band")) - F.col(m)).alias(f"_{m}")
            for m in measures
        ),
        *(F.sum(m).over(key_window).alias(f"overall_{m}") for m in measures),
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(order_by)
    return (
        bucketed.join(offsets, [*keys, "_band"])
        .withColumns(
            {
                f"running_{m}": F.col(f"_{m}") + F.sum(m).over(bucket_window)
                for m in measures
            }
        )
        .drop("_band", *(f"_{m}" for m in measures))
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``n_rows`` and exact nearest-rank percentiles per key, plus any ``extra_aggs``.

    ``histogram`` holds the row count per key and value in ``n_rows``.
    """
    running_count = F.col("running_n_rows")
    total_count = F.col("overall_n_rows")
    quantiles = (
        F.min(
            F.when(running_count * 100 >= total_count * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    cumulative = with_running_totals(histogram, keys, F.col(value_col), ["n_rows"])
    return cumulative.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), *quantiles, *extra_aggs
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1, sorting hot keys across many tasks. Keys must not be null.

    Rows are range-partitioned, sorted and materialized. The window sorts only per-partition counts.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_cols), "ranges")

    range_keys = [*keys, "_range"]
    range_stats = indexed.groupBy(*range_keys).agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = range_stats.select(
        *range_keys, (running_count - F.col("_last")).alias("_shift")
    )
    joined = join_lookup(indexed, materialize(offsets, "shifts"), range_keys, "inner")
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
