"""Column expressions for interpreting diagnosis codes, diagnosis types and flags."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName, as_column, is_full_match


class CodeRange(NamedTuple):
    """A range of three-character ICD-10 categories from ``first`` to ``last``, inclusive."""

    first: str
    last: str

    def holds(self, code: ColumnOrName) -> Column:
        """Check whether the code's category is in this range, ignoring case."""
        return F.upper(F.substring(code, 1, 3)).between(self.first, self.last)


# The ICD-10 block for diabetes mellitus, and the profession code prefix for physicians.
DIABETES = CodeRange("E10", "E14")
PHYSICIAN_PREFIX = "01"


def category(code: ColumnOrName) -> Column:
    """Normalise a manually entered ICD-10 code and return its three-character category."""
    return F.substring(F.upper(F.trim(code)), 1, 3)


def is_valid_icd10_format(code: ColumnOrName) -> Column:
    """Check for one uppercase letter followed by two to four digits, with no dot or padding."""
    return is_full_match(code, "[A-Z][0-9]{2,4}")


def is_principal(diagtype: ColumnOrName) -> Column:
    """Check whether a diagnosis type is numerically 1, e.g. ``01`` or ``1.0``. Never null."""
    value = as_column(diagtype)
    # Nearly all values are a single character and can skip the regex.
    matches_pattern = is_full_match(value, r" *\+?0*1(\.0*)? *")
    return F.when(F.octet_length(value) > 1, matches_pattern).otherwise(
        value.eqNullSafe("1")
    )


def is_yes(flag: ColumnOrName) -> Column:
    return as_column(flag).isin("y", "Y")


def as_flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(as_column(condition), 1).otherwise(0)


def any_flag(condition: ColumnOrName) -> Column:
    """Aggregate to 1 if the condition is true for any row in the group, otherwise 0."""
    return F.max(as_flag(condition))
