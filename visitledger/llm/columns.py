"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def row_key(id_col: ColumnOrName, *content_cols: ColumnOrName) -> Column:
    """Build a non-null key whose content hash distinguishes rows with duplicate or null ids."""
    return F.concat_ws(":", id_col, F.hex(F.xxhash64(*content_cols)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(array_col: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes. Appending each sum would be quadratic."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        offset = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, add_shifted)

    return bind_once(array_col, scan)
