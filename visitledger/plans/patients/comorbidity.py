"""Diagnosis co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession

from visitledger.functions.lists import collect_sorted_distinct
from visitledger.functions.text import all_non_empty
from visitledger.operators.baskets import (
    compute_associations,
    aggregate_duplicate_baskets,
)
from visitledger.plans.facts import get_categorised_diagnoses
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize


def comorbidity_pairs(
    spark: SparkSession, source: Source, *, min_patients: int = 5
) -> DataFrame:
    """Return pairs of diagnosis categories that co-occur in patients, with counts and lift."""
    patient_categories = (
        get_categorised_diagnoses(open_tables(spark, source))
        .filter(all_non_empty("hn"))
        .groupBy(*PATIENT_KEY)
        .agg(collect_sorted_distinct("category").alias("categories"))
    )
    baskets = materialize(
        aggregate_duplicate_baskets(patient_categories, "categories"), "baskets"
    )
    return compute_associations(baskets, "categories", "categories", min_patients).toDF(
        "category_a", "category_b", "both_patients", "patients_a", "patients_b", "lift"
    )
