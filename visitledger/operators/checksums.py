"""Checksums for detecting which parts of a table changed without comparing or shuffling rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKSUM_SCHEMA = "n_rows long, checksum long"


def checksum_aggregates(*columns: str) -> list[Column]:
    """Return row count and order-independent checksum aggregates that detect added rows."""
    return [
        F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64(*columns)).alias("checksum"),
    ]
