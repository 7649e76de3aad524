"""Token counting with a cache, so that no text is encoded twice with the same tokenizer."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.llm.batches import iter_array_batches
from visitledger.llm.columns import empty_if_null
from visitledger.llm.tokenizer import JsonEncoder, SentencePieceEncoder, TokenizerFile
from visitledger.operators.joins import join_lookup
from visitledger.sources import files
from visitledger.sources.workspace import materialize, new_scratch_path, read_table

_CACHE_SCHEMA = "digest binary, n_tokens long"
_BATCH_BYTES = 2**21


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    *,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its normalised text.

    The cache is keyed by the SHA-256 of the normalised text and partitioned by tokenizer version.
    Cache misses are deduplicated, encoded and appended. Duplicate entries are harmless, so runs
    can share a cache or be interrupted. Without ``cache_dir`` the cache starts empty.
    The default normalisation only repairs invalid UTF-8, as anything more would change the counts.

    Null and empty texts have zero tokens, and long texts are not truncated. Every row gets a count
    regardless of its id, including duplicate rows. Other columns are ignored. Empty input gives
    empty output.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir or new_scratch_path(spark, 'token-cache')}/tokenizer={tokenizer.version()}"
    texts = docs.select(
        F.col(id_col).alias("id"), normalise(empty_if_null(text_col)).alias("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("id", n_bytes, "digest"), "content-digests")

    uncached_digests = (
        digests.select("digest")
        .distinct()
        .join(_read_cache(spark, cache_path), "digest", "left_anti")
    )
    cache_misses = materialize(uncached_digests, "cache-misses")
    if not cache_misses.isEmpty():
        # Make the join key non-nullable, or the join's null check would hash every text again.
        digest = F.coalesce("digest", F.lit(b"")).alias("digest")
        distinct_texts = texts.select(digest, "text").dropDuplicates(["digest"])
        new_entries = distinct_texts.join(cache_misses, "digest", "left_semi").select(
            "digest", _count_tokens_column(spark, tokenizer, "text").alias("n_tokens")
        )
        new_entries.write.parquet(cache_path, mode="append")

    token_counts = join_lookup(digests, _read_cache(spark, cache_path), ["digest"])
    return token_counts.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    entries = read_table(
        spark, _CACHE_SCHEMA, *[path] if files.exists(spark, path) else []
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


@dataclass
class _LazyEncoder:
    tokenizer: TokenizerFile

    @cached_property
    def loaded(self) -> JsonEncoder | SentencePieceEncoder:
        return self.tokenizer.load()


def _count_tokens_column(
    spark: SparkSession, tokenizer: TokenizerFile, text_col: str
) -> Column:
    """Count tokens with a broadcast encoder, so workers reuse its word cache across tasks."""
    broadcast_encoder = spark.sparkContext.broadcast(_LazyEncoder(tokenizer))

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_array_batches(texts, _BATCH_BYTES):
                yield pa.array(
                    broadcast_encoder.value.loaded.count_all(chunk), pa.int64()
                )

    return token_count(text_col)
