"""Deduplication to one complete row per key.

Rows are selected with an aggregate rather than a window. Partial aggregation means that a key with
millions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName


def min_nulls_first(name: str) -> Column:
    """Aggregate a column's minimum, nulls first. Unlike structs, numeric columns need no sort."""
    return F.when(F.every(F.col(name).isNotNull()), F.min(name)).alias(name)


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    *,
    first_by: str | None = None,
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, then the other columns in order, nulls first.

    Spark shuffles the compared rows in full, even if few of their columns are read downstream.
    ``first_by`` names a leading sort column that is also aggregated separately, so a plan that
    reads only this column can prune the others from the scan.
    """
    if first_by is None:
        return _select_row_per_key(F.min, df, keys, order_by)
    return _select_row_per_key(
        F.min, df, keys, [first_by, *order_by], min_nulls_first(first_by)
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the maximum row per key, using the same ordering as ``min_row_per_key``."""
    return _select_row_per_key(F.max, df, keys, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    used_cols = {*keys, *(expr for expr in order_by if isinstance(expr, str))}
    sort_cols = [
        expr if isinstance(expr, str) else expr.alias(f"_order_{position}")
        for position, expr in enumerate(order_by)
    ]
    row_struct = F.struct(
        *sort_cols, *(name for name in df.columns if name not in used_cols)
    )
    deduped = df.groupBy(*keys).agg(agg_func(row_struct).alias("_row"), *extra_aggs)
    flat_cols = set(deduped.columns) - {"_row"}
    return deduped.select(
        [name if name in flat_cols else f"_row.{name}" for name in df.columns]
    )
