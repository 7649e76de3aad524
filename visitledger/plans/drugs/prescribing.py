"""Prescriber mismatch and polypharmacy reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import join_lookup
from visitledger.plans.facts import get_drug_lines
from visitledger.plans.lookups import LOGIN_KEY
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, open_tables


def prescriber_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Report per login how often the user who entered a drug line is not its prescriber.

    The export lists that user as the drug's provider, so a high share means misleading exports.
    """
    tables = open_tables(spark, source)
    providers = (
        tables.lookup("opduser")
        .filter(all_non_empty("doctorcode"))
        .groupBy("hospcode", F.col("loginname").alias("staff"))
        .agg(F.collect_set("doctorcode").alias("providers"))
    )
    match_status = (
        F.when(F.col("providers").isNull(), "unmapped")
        .when(~all_non_empty("doctor"), "no_prescriber")
        .when(F.array_contains("providers", F.col("doctor")), "same")
        .otherwise("other")
    )
    status_counts = (
        F.sum(F.when(match_status == status, F.col("count")).otherwise(0)).alias(
            f"{status}_lines"
        )
        for status in ("unmapped", "no_prescriber", "same", "other")
    )
    comparable_lines = F.col("same_lines") + F.col("other_lines")
    return (
        join_lookup(
            get_drug_lines(tables).groupBy(*LOGIN_KEY, "doctor").count(),
            providers,
            LOGIN_KEY,
        )
        .groupBy(*LOGIN_KEY)
        .agg(*status_counts)
        .withColumn("mismatch_share", F.try_divide("other_lines", comparable_lines))
    )


def polypharmacy_days(
    spark: SparkSession, source: Source, *, min_drugs: int = 5, window_days: int = 30
) -> DataFrame:
    """Find a patient's dispensing days with ``min_drugs`` or more distinct drugs in ``window_days``.

    The sliding distinct count is computed as a running sum: +1 when a drug enters the window and
    -1 when it expires. This avoids collecting lists of drugs.
    """
    dispensed = (
        get_drug_lines(open_tables(spark, source))
        .filter(all_non_empty("hn") & F.col("vstdate").isNotNull() & (F.col("qty") > 0))
        .select(*PATIENT_KEY, "icode", "vstdate")
        .distinct()
    )
    drug_window = Window.partitionBy(*PATIENT_KEY, "icode").orderBy("vstdate")

    def is_outside_window(later: Column, earlier: Column) -> Column:
        return F.coalesce(F.datediff(later, earlier) >= window_days, F.lit(True))

    def build_event(event_date: Column, is_dispensed: bool, delta: Column) -> Column:
        dispensed_flag = F.lit(is_dispensed).alias("given")
        return F.struct(
            event_date.alias("vstdate"), dispensed_flag, delta.alias("change")
        )

    visit_date = F.col("vstdate")
    events = F.array(
        build_event(visit_date, True, F.col("starts").cast("int")),
        F.when(
            F.col("lapses"),
            build_event(F.date_add(visit_date, window_days), False, F.lit(-1)),
        ),
    )
    daily_counts = (
        dispensed.withColumns(
            {
                "starts": is_outside_window(
                    visit_date, F.lag(visit_date).over(drug_window)
                ),
                "lapses": is_outside_window(
                    F.lead(visit_date).over(drug_window), visit_date
                ),
            }
        )
        .select(*PATIENT_KEY, F.inline(events))
        .filter(visit_date.isNotNull())
        .groupBy(*PATIENT_KEY, "vstdate")
        .agg(
            F.count_if("given").alias("drugs_today"),
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("new_drugs"),
        )
    )
    rolling_count_col = f"drugs_{window_days}_days"
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("vstdate")
    return (
        daily_counts.withColumn(rolling_count_col, F.sum("change").over(patient_window))
        .filter((F.col("drugs_today") > 0) & (F.col(rolling_count_col) >= min_drugs))
        .select(*PATIENT_KEY, "vstdate", "drugs_today", rolling_count_col, "new_drugs")
    )
