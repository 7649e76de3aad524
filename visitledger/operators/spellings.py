"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.operators.joins import join_skewed


def find_single_edit_edges(strings: DataFrame, protected: str) -> DataFrame:
    """Return edges connecting all strings that are one insertion, deletion or substitution apart.

    ``strings`` has one column of distinct values. Characters in ``protected`` are never edited.

    Each string is exploded into its single-character deletion variants. A string equal to a variant
    is one deletion away. Strings that share a variant and deletion position differ by one
    substitution; each is linked only to the group's minimum, which preserves connectivity.
    """
    strings = strings.toDF("text")
    text, position = F.col("text"), F.col("gap")
    variants = (
        strings.filter(F.length(text) > 0)
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.length(text))))
        .filter(~F.lit(protected).contains(F.substring(text, position, 1)))
        .withColumn("rest", F.overlay(text, F.lit(""), position, 1))
    )
    deletions = join_skewed(variants, strings.toDF("rest"), ["rest"], "left_semi")
    representatives = (
        variants.groupBy("gap", "rest")
        .agg(F.min(text).alias("hub"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    substitutions = join_skewed(variants, representatives, ["gap", "rest"], "inner")
    return deletions.select("text", F.col("rest").alias("linked")).union(
        substitutions.filter(text != F.col("hub")).select("text", "hub")
    )
