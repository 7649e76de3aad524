"""String helpers. Source tables represent missing text as either null or an empty string."""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_non_empty(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null and non-empty. Never returns null."""
    return reduce(
        and_, (value.isNotNull() & (value != "") for value in map(as_column, values))
    )


def empty_to_null(value: ColumnOrName) -> Column:
    return F.nullif(value, F.lit(""))


def first_filled(*values: ColumnOrName) -> Column:
    """Return the first non-null, non-empty value. Whitespace counts as non-empty."""
    return F.coalesce(*map(empty_to_null, values))


def is_full_match(value: ColumnOrName, pattern: str) -> Column:
    """Check that ``pattern`` matches the whole value. Unlike ``$``, reject a trailing newline."""
    return as_column(value).rlike(rf"\A(?:{pattern})\z")


def zero_pad(value: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters. Longer values are truncated on the right."""
    return F.lpad(as_column(value).cast("string"), width, "0")


def normalise_join_key(key: ColumnOrName) -> Column:
    """Trim trailing spaces and uppercase ASCII letters to match the facility database collation."""
    return F.translate(F.rtrim(key), ascii_lowercase, ascii_uppercase)


def single_line(value: ColumnOrName) -> Column:
    """Replace each line break, including CRLF, with a single space, then trim the result."""
    return F.trim(F.regexp_replace(value, r"\r\n?|\n", " "))


def label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Format as ``[code]name``, returning null if either part is null."""
    return F.concat(F.lit("["), code, F.lit("]"), name)
