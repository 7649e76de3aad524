"""Parsers for text cells that a spreadsheet application may have reformatted.

Each parser takes a trimmed cell and returns a typed value, or null if it is invalid. The format is
validated before casting, because Spark's casts accept values such as ``6.8E+11`` and ``2025-7``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.lists import SEPARATOR
from visitledger.functions.money import EXPORT_AMOUNT_TYPE
from visitledger.functions.text import (
    ColumnOrName,
    empty_to_null,
    is_full_match,
    zero_pad,
)

# Thai spreadsheets use Buddhist Era years: 2568 BE is 2025 CE.
BUDDHIST_YEAR_OFFSET = 543

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BUDDHIST_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/[0-9]{4}"


def trim_to_null(cell: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(cell))


def parse_cell(parser: Callable[[Column], Column], cell: ColumnOrName) -> Column:
    """Trim a cell once and apply ``parser`` to it.

    Binding the cell in a lambda also keeps the parser out of the whole-stage codegen method.
    Inlining a dozen parsers makes that method too large to JIT-compile, which halves throughput.
    """
    return F.transform(F.array(trim_to_null(cell)), lambda trimmed: parser(trimmed))[0]


def read_digits(cell: Column) -> Column:
    return F.when(is_full_match(cell, "[0-9]+"), cell)


def read_code(cell: Column, width: int) -> Column:
    """Parse a numeric code, restoring any dropped leading zeros."""
    return F.when(is_full_match(cell, f"[0-9]{{1,{width}}}"), zero_pad(cell, width))


def read_count(cell: Column) -> Column:
    return F.when(is_full_match(cell, "[0-9]{1,9}"), cell.try_cast("int"))


def read_amount(cell: Column) -> Column:
    """Parse an amount with at most two decimal places, ignoring thousands separators."""
    number = F.replace(cell, F.lit(","))
    is_valid = is_full_match(number, r"-?[0-9]{1,16}(\.[0-9]{1,2})?")
    return F.when(is_valid, number.try_cast(EXPORT_AMOUNT_TYPE))


def read_timestamp(cell: Column) -> Column:
    is_valid = is_full_match(cell, _ISO_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}")
    return F.when(is_valid, cell.try_cast("timestamp_ntz"))


def read_date(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd``, or ``d/M/yyyy`` with a Buddhist Era year.

    The year is converted before the day is validated, since leap years follow the Gregorian year.
    """
    year = F.right(cell, F.lit(4)).try_cast("int") - BUDDHIST_YEAR_OFFSET
    gregorian_date = F.concat(
        zero_pad(year, 4), F.regexp_replace(cell, _BUDDHIST_DATE_PATTERN, "-$2-$1")
    )
    return F.when(is_full_match(cell, _ISO_DATE_PATTERN), cell.try_cast("date")).when(
        is_full_match(cell, _BUDDHIST_DATE_PATTERN) & (year > 0),
        gregorian_date.try_cast("date"),
    )


def read_code_list(cell: Column) -> Column:
    """Split a cell into non-empty codes, preserving order. A null cell returns an empty array."""
    return F.array_remove(F.split(F.coalesce(cell, F.lit("")), SEPARATOR), "")


def count_cells_equal_to(columns: Sequence[str], value: str | None) -> Column:
    """Count how many of ``columns`` equal ``value`` in each row, using null-safe equality."""
    return sum(F.col(name).eqNullSafe(value).cast("int") for name in columns)


def total_chars(columns: Sequence[str]) -> Column:
    """Return the total number of code points across ``columns`` in each row."""
    return F.length(F.concat_ws("", *columns))
