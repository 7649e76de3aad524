"""Version history (SCD Type 2) built from repeated observations of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_version_history(
    observations: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tracked_cols: Sequence[str],
    step_col: str,
) -> DataFrame:
    """Return one row per change: ``version_no``, tracked columns, ``valid_from`` and ``valid_to``.

    ``observations`` has one row per key and ``ts_col``. Each change increments the version number
    by its ``step_col`` value. That is 1, except on a first row that continues a stored history,
    where it is the stored version number.

    To avoid sorting all of a key's rows together, versions are numbered within each day. Only one
    summary row per day is then sorted to compute the version offsets across days.
    """
    day_keys = [*keys, "_day"]
    day_window = Window.partitionBy(*day_keys).orderBy(ts_col)
    changes = (
        observations.withColumns(
            {"_day": F.to_date(ts_col), "_content": F.struct(*tracked_cols)}
        )
        .withColumn("_before", F.lag("_content").over(day_window))
        .filter(~F.equal_null("_before", "_content"))
        .withColumns(
            {
                "_nth": F.sum(step_col).over(day_window),
                "_next": F.lead(ts_col).over(day_window),
            }
        )
    )

    daily_summary = changes.groupBy(*day_keys).agg(
        F.min(F.struct(ts_col, "_content", "_next")).alias("first"),
        F.max_by("_content", ts_col).alias("last_content"),
        F.max("_nth").alias("steps"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_day")
    later_days_window = Window.partitionBy(*keys).orderBy(F.desc("_day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.col("_continues")
    version_increment = F.col("steps") - is_continuation.cast("int")
    first_change = F.when(is_continuation, F.col("first._next")).otherwise(
        F.col("first")[ts_col]
    )
    daily_offsets = daily_summary.withColumn(
        "_continues",
        F.lag("last_content").over(key_window).eqNullSafe(F.col("first._content")),
    ).select(
        *day_keys,
        is_continuation,
        (F.sum(version_increment).over(key_window) - F.col("steps")).alias("_base"),
        F.min(first_change).over(later_days_window).alias("_later_change"),
    )

    return (
        changes.join(daily_offsets, day_keys)
        .filter(F.col("_before").isNotNull() | ~is_continuation)
        .select(
            *keys,
            (F.col("_base") + F.col("_nth")).cast("int").alias("version_no"),
            *tracked_cols,
            F.col(ts_col).alias("valid_from"),
            F.coalesce("_next", "_later_change").alias("valid_to"),
        )
    )
