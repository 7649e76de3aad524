"""Small synthetic corpora for the tests."""

import os
import random
from collections import Counter
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.llm.tokenizer import TokenizerFile

# Names that collide with the columns the operators create.
CONFLICTING_COLUMNS = """id key place row_key node digest bare size score kept term position copies pool target
    findings licenses copy_no _key_hash KEY_ odd.name""".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


LONG_TEXT = generate_text(0, 150_000)

# Covers null and duplicate IDs; null, empty and very long text; ties; and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, LONG_TEXT, "b"),
    (5, generate_text(5, 40), "b"),
    (5, generate_text(5, 40), "b"),
    (5, generate_text(6, 40), "a"),
    (None, generate_text(7, 40), None),
    (None, generate_text(5, 40), "c"),
    (None, None, None),
    (-8, "Ünïcödé 😀 ÀB c\x00d", "c"),
    (9, generate_text(9, 40), "a"),
    (10, generate_text(9, 40), "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id long, text string, source string"
    ).coalesce(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_tokenizer_file(name: str) -> TokenizerFile:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return TokenizerFile.read(name)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return a multiset of rows for order-insensitive comparison, converting lists to tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
