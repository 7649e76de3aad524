"""Data quality reports on rows that miss a monthly export due to date mismatch or late arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.operators.ranking import exact_percentiles
from visitledger.sources.schemas import DETAIL_TABLES, SERVICE_DATE_COLUMNS, VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables, service_date
from visitledger.sources.workspace import materialize

_SOURCE_KEY = ["table_name", "hospcode"]


def detail_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count diagnoses, charges and procedures by whether they match a visit and its service date.

    A detail row is exported only if it falls in the same period as its visit, so rows in the
    ``other_month`` state are excluded from every monthly export.
    """
    tables = open_tables(spark, source)
    details = union_by_name(
        _select_with_service_date(tables, name, "vn") for name in DETAIL_TABLES
    )
    visits = (
        tables["ovst"]
        .filter(all_non_empty("vn"))
        .groupBy(*VISIT_KEY)
        .agg(F.min("vstdate").alias("visit_day"), F.lit(True).alias("has_visit"))
    )
    days_apart = F.abs(F.datediff("day", "visit_day"))
    link_state = (
        F.when(~all_non_empty("vn"), "no_vn")
        .when(F.col("has_visit").isNull(), "no_visit")
        .when(days_apart.isNull(), "no_date")
        .when(F.trunc("day", "month") != F.trunc("visit_day", "month"), "other_month")
        .when(days_apart > 0, "other_day")
        .otherwise("same_day")
    )
    return (
        join_lookup(details, visits, VISIT_KEY)
        .groupBy(*_SOURCE_KEY, link_state.alias("link_state"))
        .agg(F.count("*").alias("n_rows"), F.max(days_apart).alias("max_days_apart"))
    )


def load_delay_report(
    spark: SparkSession, source: Source, *, export_day: int = 4
) -> DataFrame:
    """Report the days from service to load per table and facility, to help schedule exports.

    The percentiles are exact. ``missed_rows`` counts rows that arrived too late for an export run
    on ``export_day`` of the following month.
    """
    tables = open_tables(spark, source)
    load_date = F.to_date("loaded_at")
    is_late = load_date > F.date_add(F.last_day("day"), export_day)
    delays = (
        union_by_name(
            _select_with_service_date(tables, name, "loaded_at")
            for name in SERVICE_DATE_COLUMNS
        )
        .filter(F.col("day").isNotNull())
        .groupBy(*_SOURCE_KEY, F.datediff(load_date, "day").alias("delay"))
        .agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("missed"))
    )
    percentiles = {"p50_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}
    missed_rows = F.sum("missed").alias("missed_rows")
    return exact_percentiles(
        materialize(delays, "delays"), _SOURCE_KEY, "delay", percentiles, missed_rows
    )


def _select_with_service_date(tables: Tables, name: str, column: str) -> DataFrame:
    table_name_col = F.lit(name).alias("table_name")
    day_col = service_date(name).alias("day")
    return tables[name].select(table_name_col, "hospcode", day_col, column)
