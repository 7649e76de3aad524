"""Analyse visits in the context of each patient's history.

Windows run over one row per patient and day, so partition size is bounded by the number of
calendar days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.codes import is_principal
from visitledger.functions.money import total
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import as_of_join, join_skewed
from visitledger.plans.facts import (
    get_latest_visit_records,
    get_dated_visits,
    get_principal_diagnoses,
    sum_visit_charges,
)
from visitledger.sources.schemas import PATIENT_KEY, VISIT_KEY
from visitledger.sources.tables import Source, open_tables


def early_revisits(
    spark: SparkSession, source: Source, *, within_days: int = 7
) -> DataFrame:
    """Find revisits for the same principal diagnosis category within ``within_days`` days.

    Multiple visits on the same day count as one contact, not as a revisit.
    """
    contacts = (
        get_principal_diagnoses(open_tables(spark, source))
        .filter(all_non_empty("hn") & F.col("vstdate").isNotNull())
        .groupBy(*PATIENT_KEY, "category", "vstdate")
        .agg(F.min("vn").alias("vn"))
    )
    patient_category_window = Window.partitionBy(*PATIENT_KEY, "category").orderBy(
        "vstdate"
    )
    lag_columns = {
        "previous_date": F.lag("vstdate").over(patient_category_window),
        "previous_vn": F.lag("vn").over(patient_category_window),
    }
    return (
        contacts.withColumns(lag_columns)
        .withColumn("gap_days", F.datediff("vstdate", "previous_date"))
        .filter(F.col("gap_days") <= within_days)
    )


def care_episodes(
    spark: SparkSession, source: Source, *, max_gap_days: int = 14
) -> DataFrame:
    """Sessionise each patient's visits into episodes of care and sum the price per episode.

    A gap of more than ``max_gap_days`` between visits starts a new episode.
    """
    tables = open_tables(spark, source)
    daily_totals = (
        get_latest_visit_records(
            get_dated_visits(tables).filter(all_non_empty("hn")), "hn"
        )
        .join(sum_visit_charges(tables), VISIT_KEY, "left")
        .groupBy(*PATIENT_KEY, "vstdate")
        .agg(F.count("*").alias("visits"), total("price").alias("price"))
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("vstdate")
    running_gap_count = F.count(F.when(F.col("gap") > max_gap_days, True)).over(
        patient_window
    )
    return (
        daily_totals.withColumn(
            "gap", F.datediff("vstdate", F.lag("vstdate").over(patient_window))
        )
        .withColumn("episode_no", (running_gap_count + 1).cast("int"))
        .groupBy(*PATIENT_KEY, "episode_no")
        .agg(
            F.min("vstdate").alias("first_date"),
            F.max("vstdate").alias("last_date"),
            F.sum("visits").alias("visits"),
            total("price").alias("price"),
        )
    )


def last_known_diagnosis(
    spark: SparkSession, source: Source, *, within_days: int = 180
) -> DataFrame:
    """For each visit without a principal diagnosis, return the patient's latest prior one, if any.

    The result is a suggestion for clinical coders. The lookback is limited to ``within_days`` days.
    """
    tables = open_tables(spark, source)
    principal = tables["ovstdiag"].filter(
        all_non_empty("icd10") & is_principal("diagtype")
    )
    visits = (
        get_dated_visits(tables)
        .filter(all_non_empty(*PATIENT_KEY))
        .select(*VISIT_KEY, "hn", "vstdate")
    )
    uncoded = join_skewed(
        visits, principal.select(VISIT_KEY).distinct(), VISIT_KEY, "left_anti"
    ).distinct()
    history = (
        principal.filter(all_non_empty("hn") & F.col("vstdate").isNotNull())
        .groupBy(*PATIENT_KEY, F.col("vstdate").alias("last_date"))
        .agg(F.min("icd10").alias("last_icd10"))
    )
    return as_of_join(
        uncoded, history, PATIENT_KEY, "vstdate", "last_date", within_days
    ).select(
        *visits.columns,
        "last_icd10",
        "last_date",
        F.datediff("vstdate", "last_date").alias("days_before"),
    )
