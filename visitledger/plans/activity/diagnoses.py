"""Diagnosis rankings and weekly spike detection per facility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month, week_start
from visitledger.functions.lists import collect_sorted_distinct
from visitledger.functions.money import zero_if_null
from visitledger.functions.text import all_non_empty
from visitledger.operators.ranking import top_n_per_key
from visitledger.plans.facts import get_categorised_diagnoses, get_principal_diagnoses
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables


def top_diagnoses(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """Return the most frequent principal diagnoses per facility and month, with their visit share.

    A visit with several principal diagnoses counts towards each, but only once in the denominator.
    """
    group_keys = ["hospcode", "month"]
    # Count each visit in the total under its minimum category, which is stable across task retries.
    counts = (
        get_principal_diagnoses(open_tables(spark, source))
        .filter(F.col("vstdate").isNotNull())
        .groupBy(*VISIT_KEY, F.trunc("vstdate", "month").alias("month"))
        .agg(collect_sorted_distinct("category").alias("categories"))
        .select(*group_keys, F.posexplode("categories").alias("position", "category"))
        .groupBy(*group_keys, "category")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("position") == 0).alias("firsts"),
        )
        .withColumn("all_visits", F.sum("firsts").over(Window.partitionBy(*group_keys)))
    )
    ranked = top_n_per_key(
        counts, group_keys, [F.desc("visits"), "category"], top, "rank_no"
    )
    return ranked.select(
        "hospcode",
        format_month("month").alias("service_month"),
        "rank_no",
        "category",
        "visits",
        (F.col("visits") / F.col("all_visits")).alias("visit_share"),
    )


def weekly_diagnosis_signals(
    spark: SparkSession,
    source: Source,
    *,
    baseline_weeks: int = 8,
    deviations: int = 3,
    min_cases: int = 3,
) -> DataFrame:
    """Flag weeks in which a facility's case count for a diagnosis spikes above a rolling baseline.

    A signal requires at least ``min_cases`` and a count more than ``deviations`` standard
    deviations above the baseline mean. Weeks without cases count as 0 in the baseline. Weeks are
    reported only once there is enough history for a full baseline.
    """
    diagnoses = get_categorised_diagnoses(open_tables(spark, source)).filter(
        all_non_empty("vn") & F.col("vstdate").isNotNull()
    )
    week = week_start("vstdate").alias("week_start")
    weekly_counts = diagnoses.groupBy("hospcode", "category", week).agg(
        F.count_distinct("vn").alias("cases")
    )
    baseline_window = (
        Window.partitionBy("hospcode", "category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    cases = F.col("cases").cast("decimal(14,0)")
    baseline_sum = F.col("earlier").cast("decimal(16,0)")
    baseline_cols = {
        "earlier": zero_if_null(F.sum("cases").over(baseline_window)),
        "squares": zero_if_null(F.sum(cases * cases).over(baseline_window)),
    }
    # Scaling by the number of weeks makes both sides integers, so the threshold check is exact.
    scaled_variance = baseline_weeks * F.col("squares") - baseline_sum * baseline_sum
    excess = baseline_weeks * cases - baseline_sum
    is_signal = (
        (cases >= min_cases)
        & (excess > 0)
        & (excess * excess > deviations**2 * scaled_variance)
    )
    first_week = diagnoses.agg(week_start(F.min("vstdate"))).scalar()
    return (
        weekly_counts.withColumns(baseline_cols)
        .filter(F.datediff("week_start", first_week) >= 7 * baseline_weeks)
        .select(
            *weekly_counts.columns,
            (F.col("earlier") / baseline_weeks).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_weeks).alias("baseline_sd"),
            is_signal.alias("is_signal"),
        )
    )
