"""Batching helpers that keep Python worker memory independent of Spark's Arrow batch size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_batches(texts: pa.Array, target_chars: int) -> Iterator[list]:
    """Yield lists of about ``target_chars`` characters. Values must be non-null and stay whole."""
    batch, batch_chars = [], 0
    for value in texts:
        batch.append(value.as_py())
        batch_chars += len(batch[-1])
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def iter_array_batches(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield zero-copy slices of about ``target_bytes``. Values must be non-null and stay whole."""
    batch_ids = np.cumsum(pc.binary_length(texts)) // target_bytes
    _, starts = np.unique(batch_ids, return_index=True)
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))
