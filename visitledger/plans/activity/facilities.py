"""Monthly and daily activity metrics per facility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.money import EXPORT_TOTAL_TYPE, total
from visitledger.period import ALL_MONTHS
from visitledger.plans.export.build import summarise_visits
from visitledger.plans.facts import count_daily_visits, get_dated_visits
from visitledger.sources.tables import Source, open_tables


def facility_month_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise volume, services and price per facility and month, matching the monthly exports.

    ``visit_change`` compares with the previous calendar month and ``volume_rank`` ranks facilities
    within the month. Column pruning means the exports' text columns are never computed.
    """
    monthly_totals = (
        summarise_visits(open_tables(spark, source), ALL_MONTHS)
        .groupBy("hospcode", "start_date")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("pid").alias("patients"),
            F.count_if(F.col("has_pdx_code") == 1).alias("with_pdx"),
            F.count_if(F.col("count_drug_use") > 0).alias("with_drug"),
            F.count_if(F.col("count_procedure_use") > 0).alias("with_procedure"),
            F.count_if(F.col("doctor_dm") == 1).alias("with_diabetes"),
            total("price", EXPORT_TOTAL_TYPE).alias("total_price"),
        )
    )
    facility_window = Window.partitionBy("hospcode").orderBy("start_date")
    is_consecutive = F.lag("start_date").over(facility_window) == F.add_months(
        "start_date", -1
    )
    rank_window = Window.partitionBy("start_date").orderBy(F.desc("visits"))
    return monthly_totals.withColumns(
        {
            "start_date": format_month("start_date"),
            "visit_change": F.when(
                is_consecutive, F.col("visits") - F.lag("visits").over(facility_window)
            ),
            "volume_rank": F.rank().over(rank_window),
        }
    ).withColumnRenamed("start_date", "service_month")


def daily_visit_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily visit counts with a 7-day rolling mean and days since the last visit.

    Each series runs to the latest date across all facilities, revealing any that stopped reporting.
    """
    tables = open_tables(spark, source)
    facility_window = Window.partitionBy("hospcode").orderBy("service_date")
    max_date = get_dated_visits(tables).agg(F.max("vstdate")).scalar()
    gap_end = F.coalesce(F.date_sub("next_day", 1), max_date)
    days_since_visit = F.col("silent_days")
    series = (
        count_daily_visits(tables)
        .withColumn("next_day", F.lead("service_date").over(facility_window))
        .withColumn("silence", F.datediff(gap_end, "service_date"))
        .withColumn("silent_days", F.explode(F.sequence(F.lit(0), "silence")))
        .withColumns(
            {
                "service_date": F.date_add("service_date", days_since_visit),
                "visits": F.when(days_since_visit == 0, F.col("visits")).otherwise(0),
            }
        )
    )
    month_window = Window.partitionBy("hospcode", F.trunc("service_date", "month"))
    return series.select(
        "hospcode",
        "service_date",
        "visits",
        F.avg("visits").over(facility_window.rowsBetween(-6, 0)).alias("mean_7_days"),
        F.sum("visits")
        .over(month_window.orderBy("service_date"))
        .alias("month_to_date"),
        days_since_visit,
    )
