"""Provider workload and dental service reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.plans.export.procedures import build_dental_lookup
from visitledger.plans.lookups import PROVIDER_KEY
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables, service_date

_VISIT_COUNT_COLUMN_BY_TABLE = {
    "ovstdiag": "diagnosis_visits",
    "opitemrece": "charge_visits",
    "dtmain": "dental_visits",
    "doctor_operation": "operation_visits",
}


def provider_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count each provider's monthly visits by activity type, with active days and the peak day."""
    tables = open_tables(spark, source)
    activity = union_by_name(
        tables[name].select(
            *VISIT_KEY,
            "doctor",
            service_date(name).alias("day"),
            F.lit(name).alias("table_name"),
        )
        for name in _VISIT_COUNT_COLUMN_BY_TABLE
    ).filter(all_non_empty("vn", "doctor") & F.col("day").isNotNull())

    # Encode each visit's days as a bitmask, so all distinct counts share one shuffle of visits.
    day_bit = F.call_function("shiftleft", F.lit(1), F.day("day") - 1)
    visits = activity.groupBy(
        *VISIT_KEY, "doctor", F.trunc("day", "month").alias("month")
    ).agg(
        F.bit_or(day_bit).alias("days"),
        *(
            F.bool_or(F.col("table_name") == name).alias(name)
            for name in _VISIT_COUNT_COLUMN_BY_TABLE
        ),
    )
    monthly_counts = visits.groupBy(*PROVIDER_KEY, "month").agg(
        *(
            F.count_if(name).alias(column)
            for name, column in _VISIT_COUNT_COLUMN_BY_TABLE.items()
        ),
        F.count("*").alias("visits"),
        F.array(*(F.sum(F.bit_get("days", F.lit(day))) for day in range(31))).alias(
            "per_day"
        ),
    )

    provider_types = (
        tables.lookup("doctor")
        .groupBy("hospcode", F.col("code").alias("doctor"))
        .agg(F.min("provider_type_code").alias("provider_type_code"))
    )
    peak = F.array_max("per_day")
    return join_lookup(monthly_counts, provider_types, PROVIDER_KEY).select(
        *PROVIDER_KEY,
        format_month("month").alias("service_month"),
        "provider_type_code",
        *_VISIT_COUNT_COLUMN_BY_TABLE.values(),
        "visits",
        F.size(F.array_remove("per_day", 0)).cast("long").alias("active_days"),
        F.date_add("month", F.array_position("per_day", peak).cast("int") - 1).alias(
            "peak_day"
        ),
        peak.alias("peak_visits"),
    )


def dental_service_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise dental services per facility and month, as the export's dental columns are constant.

    ``lost_visits`` counts visits the export omits because no treatment has a standard code.
    """
    tables = open_tables(spark, source)
    treatment_key = ["hospcode", "tmcode"]
    catalogue = (
        build_dental_lookup(tables)
        .groupBy(*treatment_key)
        .agg(
            F.bool_or(F.col("check_dent_treatment") == 1).alias("treats"),
            F.bool_or(F.col("procedure_code").isNotNull()).alias("coded"),
        )
    )
    visits = (
        tables["dtmain"]
        .filter(all_non_empty("vn") & F.col("vstdate").isNotNull())
        .transform(join_lookup, catalogue, treatment_key)
        .groupBy(*VISIT_KEY, F.trunc("vstdate", "month").alias("month"))
        .agg(
            F.size(F.collect_set("tmcode")).alias("treatments"),
            F.bool_or("treats").alias("treated"),
            (F.count_if("coded") == 0).alias("lost"),
        )
    )
    diagnosed = (
        tables["ovstdiag"]
        .filter(all_non_empty("vn", "icd10"))
        .select(VISIT_KEY)
        .distinct()
    )
    return (
        visits.join(diagnosed.withColumn("diagnosed", F.lit(True)), VISIT_KEY, "left")
        .groupBy("hospcode", format_month("month").alias("service_month"))
        .agg(
            F.count("*").alias("dental_visits"),
            F.sum("treatments").alias("treatments"),
            F.count_if("treated").alias("treated_visits"),
            F.count_if("lost").alias("lost_visits"),
            F.count_if(F.col("diagnosed").isNull()).alias("undiagnosed_visits"),
        )
    )
