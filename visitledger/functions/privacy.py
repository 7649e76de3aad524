"""Column expressions for detecting and masking citizen IDs."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName, as_column, is_full_match

# Export placeholder for sensitive values that must not leave the facility.
MASK = "xxx"
CITIZEN_ID_PATTERN = "[0-9]{13}"


def strip_separators(value: ColumnOrName) -> Column:
    """Remove the dashes and spaces that users type into long numbers."""
    return F.replace(F.replace(value, F.lit("-")), F.lit(" "))


def mask_if_equal(value: ColumnOrName, sensitive_value: ColumnOrName) -> Column:
    """Trim ``value`` and mask it if it equals the trimmed ``sensitive_value``. Nulls never match."""
    trimmed = F.trim(value)
    return F.when(trimmed == F.trim(sensitive_value), MASK).otherwise(trimmed)


def citizen_id(value: ColumnOrName) -> Column:
    """Return the 13-digit citizen ID, or null if it is malformed or the all-zero placeholder."""
    digits = strip_separators(value)
    return F.when(is_full_match(digits, f"(?!0{{13}}){CITIZEN_ID_PATTERN}"), digits)


def contains_id_like_number(text: Column) -> Column:
    """Check whether the text contains a digit sequence exactly as long as a citizen ID."""
    return text.rlike(f"(?<![0-9]){CITIZEN_ID_PATTERN}(?![0-9])")


def pseudonymize(value: ColumnOrName, secret: str) -> Column:
    """Return the value's hex HMAC-SHA256, keyed by the secret's SHA-512. Nulls are preserved."""
    key = hashlib.sha512(secret.encode()).digest()
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = as_column(value).cast("string").cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )
