"""Exact monetary arithmetic. Amounts use decimal types from the scan to the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName, as_column

# Ledger amounts have scale 3 and export amounts have scale 2; totals use a higher precision.
LEDGER_AMOUNT_TYPE = "decimal(15,3)"
LEDGER_TOTAL_TYPE = "decimal(28,3)"
EXPORT_AMOUNT_TYPE = "decimal(18,2)"
EXPORT_TOTAL_TYPE = "decimal(28,2)"


def cut_to_cents(amount: Column) -> Column:
    """Truncate toward zero to two decimals, so -1.239 becomes -1.23. A cast would give -1.24."""
    truncated = F.when(amount < 0, F.ceil(amount, 2)).otherwise(F.floor(amount, 2))
    return truncated.cast(EXPORT_AMOUNT_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: ColumnOrName, result_type: str = LEDGER_TOTAL_TYPE) -> Column:
    """Aggregate to the exact sum, or 0 if there are no non-null amounts."""
    return zero_if_null(F.sum(as_column(amount))).cast(result_type)
