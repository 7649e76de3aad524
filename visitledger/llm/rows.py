"""Filtering documents against narrow key tables while preserving all document columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitledger.llm.columns import row_key
from visitledger.sources.workspace import materialize

_MAX_BLOOM_FILTER_WORDS = 2**21


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def apply_bloom_filter(df: DataFrame, key_col: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key_col`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Each key sets two bits in a broadcast Bloom filter of at most 2**21 words. The false positive
    rate is about 1 in 40 at ten million keys. The size is capped, so more keys raise that rate.
    """
    key_hash = F.xxhash64(key_col)
    word_col = unique_column_name(df, "word")
    mask_col = unique_column_name(df, "mask")
    word_index = F.pmod(
        F.shiftright(key_hash, 12), F.lit(_MAX_BLOOM_FILTER_WORDS)
    ).alias(word_col)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hash_part, F.lit(64)).cast("int")
        )
        for hash_part in (key_hash, F.shiftright(key_hash, 6))
    )
    key_bits = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index).agg(F.bit_or(key_bits).alias(mask_col))
    probed_df = df.select("*", word_index).join(F.broadcast(bloom_df), word_col)
    return probed_df.filter(F.col(mask_col).bitwiseAND(key_bits) == key_bits).drop(
        word_col, mask_col
    )


def anti_join_keys(
    docs: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Return the documents whose key is not in the single-column ``excluded_keys_df``.

    The keys are materialized first so that Spark knows their size and can broadcast a small key
    set instead of shuffling the text.
    """
    key_col = unique_column_name(docs, "key")
    keys_df = materialize(excluded_keys_df.toDF(key_col), "unwanted-keys")
    return (
        docs.withColumn(key_col, key).join(keys_df, key_col, "left_anti").drop(key_col)
    )


def select_one_per_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one document for each ``row_key`` of ID and text in the single-column ``keys_df``.

    Ties are broken by a hash of the non-text columns. Each task deduplicates locally before the
    shuffle, and the join reuses that partitioning, so each text is shuffled only once.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    non_text_cols = (
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
        if name != text_col
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(*non_text_cols).cast("string"))
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(materialize(keys_df.toDF(key_col), "wanted-keys"), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
