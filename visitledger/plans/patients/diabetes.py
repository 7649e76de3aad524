"""Registry, retention and follow-up reports for diabetes patients.

Rows are aggregated to one per patient and day before any sort. This bounds a patient's history by
the number of calendar days, even for a walk-in patient number shared by thousands of people.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import date_literal, format_month
from visitledger.functions.lists import collect_sorted_distinct
from visitledger.functions.money import zero_if_null
from visitledger.plans.facts import filter_diabetes_diagnoses
from visitledger.plans.lookups import with_physician_flag
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, open_tables

DEFAULT_REPORTING_DATE = date(2025, 8, 31)


def diabetes_registry(
    spark: SparkSession,
    source: Source,
    *,
    reporting_date: date = DEFAULT_REPORTING_DATE,
    overdue_days: int = 90,
) -> DataFrame:
    """Summarise each diabetes patient's contacts, physician confirmation and overdue status."""
    tables = open_tables(spark, source)
    as_of_date = date_literal(reporting_date)
    diagnoses = filter_diabetes_diagnoses(tables["ovstdiag"]).filter(
        F.col("vstdate") <= as_of_date
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("vstdate")
    return (
        with_physician_flag(diagnoses, tables)
        .groupBy(*PATIENT_KEY, "vstdate")
        .agg(
            F.min(F.upper("icd10")).alias("code"),
            F.bool_or("is_physician").alias("confirmed"),
        )
        .withColumn("gap", F.datediff("vstdate", F.lag("vstdate").over(patient_window)))
        .groupBy(*PATIENT_KEY)
        .agg(
            F.min("vstdate").alias("first_date"),
            F.max("vstdate").alias("last_date"),
            F.count("*").alias("contact_days"),
            F.max("gap").alias("longest_gap_days"),
            F.max_by("code", "vstdate").alias("last_code"),
            F.min(F.when(F.col("confirmed"), F.col("vstdate"))).alias("physician_date"),
        )
        .withColumn("overdue", F.datediff(as_of_date, "last_date") > overdue_days)
    )


def diabetes_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first diabetes diagnosis.

    Any visit counts as a return. Months with no returning patients are included.
    """
    tables = open_tables(spark, source)
    cohort_members = (
        filter_diabetes_diagnoses(tables["ovstdiag"])
        .groupBy(*PATIENT_KEY)
        .agg(F.trunc(F.min("vstdate"), "month").alias("cohort"))
    )
    visit_months = tables["ovst"].select(
        *PATIENT_KEY, F.trunc("vstdate", "month").alias("month")
    )

    def months_since_cohort(month: Column | str) -> Column:
        return F.months_between(month, "cohort").cast("int")

    retained_counts = (
        cohort_members.join(visit_months.distinct(), PATIENT_KEY)
        .groupBy("cohort", months_since_cohort("month").alias("months_after"))
        .agg(F.count("*").alias("returned"))
    )
    month_spine = (
        cohort_members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "horizon", months_since_cohort(visit_months.agg(F.max("month")).scalar())
        )
        .filter(F.col("horizon") >= 1)
        .withColumn("months_after", F.explode(F.sequence(F.lit(1), "horizon")))
    )
    return month_spine.join(retained_counts, ["cohort", "months_after"], "left").select(
        format_month("cohort").alias("cohort_month"),
        "months_after",
        "cohort_size",
        zero_if_null("returned").alias("returned"),
        (zero_if_null("returned") / F.col("cohort_size")).alias("retention"),
    )


def countable_diabetes_followups(
    spark: SparkSession, source: Source, *, min_gap_days: int = 28
) -> DataFrame:
    """Flag diabetes contacts as follow-ups if at least ``min_gap_days`` after the last counted one.

    Whether a date counts depends on which earlier dates counted, which a window frame cannot
    express, so this folds over each patient's sorted distinct dates. Uncounted dates do not reset
    the interval.
    """

    def append_if_due(counted_dates: Column, contact_date: Column) -> Column:
        is_due = F.datediff(contact_date, F.element_at(counted_dates, -1)) >= max(
            min_gap_days, 1
        )
        return F.when(is_due, F.concat(counted_dates, F.array(contact_date))).otherwise(
            counted_dates
        )

    patients = (
        filter_diabetes_diagnoses(open_tables(spark, source)["ovstdiag"])
        .groupBy(*PATIENT_KEY)
        .agg(collect_sorted_distinct("vstdate").alias("days"))
        .withColumn(
            "due", F.aggregate("days", F.array(F.col("days")[0]), append_if_due)
        )
    )
    dates_by_flag = F.create_map(
        F.lit(True), "due", F.lit(False), F.array_except("days", "due")
    )
    contacts = patients.select(
        *PATIENT_KEY, F.explode(dates_by_flag).alias("counted", "days")
    ).select(*PATIENT_KEY, F.explode("days").alias("vstdate"), "counted")
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("vstdate")
    counted_date = F.when(F.col("counted"), F.col("vstdate"))
    return contacts.withColumns(
        {
            "anchor_date": F.max(counted_date).over(patient_window),
            "followup_no": F.count(counted_date).over(patient_window).cast("int"),
        }
    )
