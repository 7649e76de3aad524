"""Date and time helpers. Source timestamps are in local time with no time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName, as_column


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date or local timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(date_col), "yyyy-MM")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_col, "week")


def epoch_micros(timestamp_col: ColumnOrName) -> Column:
    """Convert a local timestamp to epoch microseconds, unaffected by session time zone or DST."""
    seconds = (as_column(timestamp_col) - timestamp_ntz_literal("1970-01-01")).cast(
        "decimal(18,6)"
    )
    return F.unix_micros(F.timestamp_seconds(seconds))


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the host's time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal."""
    return F.lit(value.isoformat()).cast("date")
