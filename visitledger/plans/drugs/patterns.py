"""Drug co-occurrence and diagnosis-drug associations across all facilities."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.lists import collect_sorted_distinct
from visitledger.functions.text import all_non_empty
from visitledger.operators.baskets import (
    compute_associations,
    aggregate_duplicate_baskets,
    find_frequent_itemsets,
)
from visitledger.plans.facts import get_categorised_diagnoses, get_prescriptions
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize

_REGIMEN_SEPARATOR = " + "

# Sketch error is at most 3.5 / (items tracked) of all visits: here, one eighth of the threshold.
_TRACKED_PER_COMMON_REGIMEN = 28
# Merge sketches in two stages so that no task receives a sketch from every other task.
_SKETCHES_PER_MERGE = 256


def diagnosis_drug_lift(
    spark: SparkSession, source: Source, *, min_visits: int = 5
) -> DataFrame:
    """Compute lift for diagnosis-drug pairs, as a baseline for prescribing reviews.

    Only visits with both a diagnosis and a drug are included. A lift of 1 indicates independence.
    """
    tables = open_tables(spark, source)
    visit_diagnoses = (
        get_categorised_diagnoses(tables)
        .filter(all_non_empty("vn"))
        .groupBy(*VISIT_KEY)
        .agg(collect_sorted_distinct("category").alias("categories"))
    )
    visits = visit_diagnoses.join(get_prescriptions(tables), VISIT_KEY)
    baskets = materialize(
        aggregate_duplicate_baskets(visits, "categories", "drugs"), "baskets"
    )
    return compute_associations(baskets, "categories", "drugs", min_visits).toDF(
        "category", "drug_name", "both_visits", "category_visits", "drug_visits", "lift"
    )


def frequent_drug_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_visits: int = 5,
    min_share: float = 0.002
) -> DataFrame:
    """Find all drug sets of any size that are frequently dispensed together, with exact counts.

    A set must occur in at least ``min_visits`` visits and ``min_share`` of all visits with a drug.
    """
    baskets = materialize(
        aggregate_duplicate_baskets(
            get_prescriptions(open_tables(spark, source)), "drugs"
        ),
        "baskets",
    )
    total_visits = baskets.agg(F.sum("weight")).first()[0] or 0
    min_support = max(min_visits, math.ceil(Fraction(str(min_share)) * total_visits))
    return find_frequent_itemsets(baskets, "drugs", min_support).select(
        F.array_join("itemset", _REGIMEN_SEPARATOR).alias("drug_set"),
        F.size("itemset").alias("set_size"),
        F.col("support").alias("visits"),
        (F.col("support") / total_visits).alias("support"),
    )


def approx_common_regimens(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent regimens (complete prescriptions).

    Most regimens occur once, so an exact count would shuffle nearly every visit again. Each task
    keeps a fixed-size frequent-items sketch instead. The sketch only overestimates, by less than
    one eighth of ``min_share``, so no regimen that reaches that share is missed.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_tracked = F.lit(math.ceil(_TRACKED_PER_COMMON_REGIMEN / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate",
        F.array_join("drugs", _REGIMEN_SEPARATOR),
        max_tracked,
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    estimates = (
        get_prescriptions(open_tables(spark, source))
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(sketch.alias("sketch"), F.count("*").alias("visits"))
        # This key yields a single group. Without it, tasks with no rows fail on an empty merge.
        .groupBy(F.col("visits") > 0)
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("visits").alias("total_visits"),
        )
    )
    return estimates.select(
        F.inline("top").alias("regimen", "visits"), "total_visits"
    ).filter(F.col("visits") / F.col("total_visits") >= min_share)
