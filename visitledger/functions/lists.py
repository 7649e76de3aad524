"""Expressions that build the export's list columns.

Lists contain distinct non-null values in a deterministic order and are never truncated. Values
are collected into sets map-side, so duplicates are dropped before the shuffle and a group's cost
depends only on its distinct values. Lists stay arrays until ``to_comma_separated`` formats them.

The ``merge_`` variants take an array per row. They support lookup tables with duplicate keys,
which are pre-aggregated to one row of arrays per key to avoid join fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName, empty_to_null

SEPARATOR = ","


def collect_sorted_distinct(value: ColumnOrName) -> Column:
    """Collect the distinct values, sorted ascending by code point."""
    return F.sort_array(F.collect_set(value))


def merge_sorted_distinct(values: ColumnOrName) -> Column:
    """Collect the distinct elements of all arrays, sorted ascending by code point."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(values))))


def distinct_ordered_by(structs: ColumnOrName, field: str, by: str) -> Column:
    """Return the distinct values of ``field`` from an array of structs.

    Values are ordered by their lowest ``by`` (nulls first), with ties broken by the value itself.
    """
    return _distinct_values_by_rank(
        F.transform(structs, lambda row: _make_ranked_value(row[by], row[field]))
    )


def merge_distinct_ordered_by(structs: ColumnOrName, field: str, by: str) -> Column:
    """Like ``distinct_ordered_by``, but flatten an array-typed ``field`` first."""

    def to_ranked_values(row: Column) -> Column:
        return F.transform(
            F.coalesce(row[field], F.array()),
            lambda value: _make_ranked_value(row[by], value),
        )

    return _distinct_values_by_rank(F.flatten(F.transform(structs, to_ranked_values)))


def to_comma_separated(values: ColumnOrName) -> Column:
    """Join an array with commas. An empty array returns null, while ``['']`` returns ``''``."""
    return F.when(F.size(values) > 0, F.array_join(values, SEPARATOR))


def list_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of a row's true conditions, or null if none."""
    names = (F.when(conditions[name], name) for name in sorted(conditions))
    return empty_to_null(F.concat_ws(SEPARATOR, *names))


def _make_ranked_value(rank: Column, value: Column) -> Column:
    return F.struct(rank.alias("rank"), value.alias("value"))


def _distinct_values_by_rank(ranked_values: Column) -> Column:
    return F.array_compact(F.array_distinct(F.sort_array(ranked_values)["value"]))
