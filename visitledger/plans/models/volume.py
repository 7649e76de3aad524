"""Forecast visit volume per facility."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import date_literal
from visitledger.functions.money import zero_if_null
from visitledger.period import Period
from visitledger.plans.facts import count_daily_visits
from visitledger.plans.models.training import DEFAULT_SPLIT_DATE
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize

DEFAULT_HORIZON = Period.month_of(DEFAULT_SPLIT_DATE)

# Visit count at which a facility's own weekly seasonality has the same weight as the pooled prior.
_PRIOR_VISITS = 100


def estimate_weekday_rates(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate visits per facility and ``weekday`` as the daily mean times a seasonal factor.

    Small facilities have too few visits to estimate their own seasonality, so each facility's
    factors are shrunk towards the pooled factors. The window input has seven rows per facility.
    """
    weekday = F.col("weekday")
    weekday_visits = history.groupBy(
        "hospcode", F.weekday("service_date").alias("weekday")
    ).agg(F.sum("visits").alias("visits"))
    first_occurrence = F.date_add(
        "opened", F.pmod(weekday - F.weekday("opened"), F.lit(7))
    )
    n_occurrences = F.ceil(F.datediff(date_literal(cutoff_date), first_occurrence) / 7)
    facility_weekdays = (
        history.groupBy("hospcode")
        .agg(F.min("service_date").alias("opened"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(weekday_visits, ["hospcode", "weekday"], "left")
        .withColumns({"days": n_occurrences, "visits": zero_if_null("visits")})
    )

    def sum_over(column: str, partition_key: str) -> Column:
        return F.sum(column).over(Window.partitionBy(partition_key))

    level = sum_over("visits", "hospcode") / sum_over("days", "hospcode")
    baseline = facility_weekdays.withColumns(
        {"level": level, "if_flat": level * F.col("days")}
    )
    pooled_seasonality = F.coalesce(
        F.try_divide(sum_over("visits", "weekday"), sum_over("if_flat", "weekday")),
        F.lit(1.0),
    )
    prior = _PRIOR_VISITS / 7
    seasonality = (F.col("visits") + prior * pooled_seasonality) / (
        F.col("if_flat") + prior
    )
    return baseline.select(
        "hospcode", weekday, (F.col("level") * seasonality).alias("forecast")
    )


def visit_volume_forecast(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each facility's daily visits over ``period`` from the preceding history.

    The output includes ``actual`` for comparison. A value far below the forecast suggests
    missing data.
    """
    daily_visits = materialize(
        count_daily_visits(open_tables(spark, source)), "daily-visits"
    )
    start = date_literal(period.start)
    stop = date_literal(period.stop)
    rates = estimate_weekday_rates(
        daily_visits.filter(F.col("service_date") < start), period.start
    )
    return (
        rates.withColumn("service_date", F.explode(F.sequence(start, stop)))
        .filter(F.weekday("service_date") == F.col("weekday"))
        .join(daily_visits, ["hospcode", "service_date"], "left")
        .select(
            "hospcode",
            "service_date",
            zero_if_null("visits").alias("actual"),
            "forecast",
        )
    )
