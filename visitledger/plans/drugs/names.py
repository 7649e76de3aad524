"""Canonical drug names for the spelling variants used across facilities."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.money import zero_if_null
from visitledger.functions.text import all_non_empty
from visitledger.operators.components import connected_components
from visitledger.operators.joins import join_lookup, join_skewed
from visitledger.operators.spellings import find_single_edit_edges
from visitledger.sources.schemas import ITEM_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize


def drug_name_groups(
    spark: SparkSession, source: Source, *, min_length: int = 10
) -> DataFrame:
    """Map each facility's drug code and spelling to a canonical name and that name's total quantity.

    Case, spaces and commas are ignored. Spellings at edit distance 1 are grouped transitively.
    Digits must match because they indicate the strength. Spellings shorter than ``min_length`` are
    not fuzzy-matched, since a typo cannot be distinguished from a different drug. The canonical
    name (``common_name``) is the spelling used by the most facilities.
    """
    tables = open_tables(spark, source)
    catalogue = (
        tables["drugitems"]
        .select(*ITEM_KEY, F.translate(F.lower("name"), " ,", "").alias("spelling"))
        .filter(F.col("icode").isNotNull() & all_non_empty("spelling"))
    )
    candidates = (
        catalogue.select("spelling")
        .filter(F.length("spelling") >= min_length)
        .distinct()
    )
    components = connected_components(
        find_single_edit_edges(candidates, protected=string.digits)
    )
    entries = materialize(
        join_lookup(catalogue, components.toDF("spelling", "component"), ["spelling"])
        .withColumn("component", F.coalesce("component", "spelling"))
        .distinct(),
        "spellings",
    )

    canonical_name = F.min(F.struct(-F.col("facilities"), "spelling"))["spelling"]
    names = (
        entries.groupBy("component", "spelling")
        .agg(F.count_distinct("hospcode").alias("facilities"))
        .groupBy("component")
        .agg(canonical_name.alias("common_name"), F.count("*").alias("n_spellings"))
    )
    quantities = (
        tables["opitemrece"]
        .groupBy(*ITEM_KEY)
        .agg(F.sum("qty").alias("qty"))
        .join(entries.select(*ITEM_KEY, "component").distinct(), ITEM_KEY)
        .groupBy("component")
        .agg(F.sum("qty").alias("qty"))
    )
    return join_skewed(
        entries, names.join(quantities, "component", "left"), ["component"]
    ).select(
        *ITEM_KEY,
        "spelling",
        "common_name",
        "n_spellings",
        zero_if_null("qty").alias("group_qty")
    )
