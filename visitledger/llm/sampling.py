"""Size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 2**52


def sample_by_hash(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest hashes of ``key_col``.

    A plain top-k would collect ``max_rows`` rows from every partition, so rows are prefiltered.
    """
    hash_bucket = F.pmod(F.xxhash64(key_col), F.lit(_NUM_HASH_BUCKETS))
    candidates_df = df.filter(
        hash_bucket < _NUM_HASH_BUCKETS * 3 * max_rows / max(df.count(), 1)
    ).distinct()
    return candidates_df.orderBy(hash_bucket, *df.columns).limit(max_rows)
