"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the plan's inputs. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup that is no larger than its source tables, broadcasting it when possible.

    Spark overestimates the size of join outputs and would shuffle all of ``rows`` before finding
    that the lookup is small, so the lookup's inputs are measured instead. It is broadcast if they
    fit within ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are shuffled.
    When plan statistics are unavailable, as under Spark Connect, Spark chooses the join strategy.
    """
    if not hasattr(lookup, "_jdf"):
        return join_skewed(rows, lookup, keys, how)
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_input_bytes(lookup) <= threshold:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_skewed(rows, lookup, keys, how)


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split the hot keys of ``rows`` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate on the same keys, before or after,
    prevents this. Adding a hash to the join keys gives the join its own partitioning, and a numeric
    sort key instead of strings with a common prefix.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (rows, other)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def left_join_summaries(
    base: DataFrame, keys: Sequence[str], *summaries: DataFrame
) -> DataFrame:
    """Left-join summaries to ``base``. Each must have one row per key to avoid join fan-out."""
    return reduce(
        lambda rows, summary: rows.join(summary, list(keys), "left"), summaries, base
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    history_date_col: str,
    max_days: int,
) -> DataFrame:
    """Left-join each row to the latest history row dated 1 to ``max_days`` days before it.

    ``history`` has one row per key and date. Each history row is valid for a date interval that
    overlaps at most two buckets of ``max_days`` days. Joining on the bucket keeps this an
    equi-join with at most ``max_days`` candidates per row, regardless of the history's length.
    """
    next_date = F.lead(history_date_col).over(
        Window.partitionBy(*keys).orderBy(history_date_col)
    )
    intervals = history.withColumns(
        {
            "_first": F.date_add(history_date_col, 1),
            "_last": F.least(next_date, F.date_add(history_date_col, max_days)),
        }
    )

    def get_bucket(name: str) -> Column:
        return F.floor(F.unix_date(name) / max_days)

    bucketed_history = intervals.withColumn(
        "_block", F.explode(F.sequence(get_bucket("_first"), get_bucket("_last")))
    ).withColumnsRenamed({key: f"_{key}" for key in keys})
    join_conditions = [
        *(F.col(key) == F.col(f"_{key}") for key in keys),
        get_bucket(date_col) == F.col("_block"),
        F.col(date_col).between(F.col("_first"), F.col("_last")),
    ]
    history_cols = [name for name in history.columns if name not in keys]
    return rows.join(bucketed_history, join_conditions, "left").select(
        *rows.columns, *history_cols
    )
