"""Reports on facilities' submission completeness, resubmission changes and software versions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import date_literal, format_month
from visitledger.functions.money import zero_if_null
from visitledger.functions.privacy import MASK
from visitledger.operators.dedupe import max_row_per_key
from visitledger.operators.joins import join_lookup
from visitledger.period import Period
from visitledger.plans.inbox.conform import (
    CODE_LIST_COLUMNS,
    RECENCY_COLUMNS,
    get_accepted_rows,
)
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize

DEFAULT_DUE_PERIOD = Period(date(2025, 3, 1), date(2025, 8, 31))
UNKNOWN_VERSION = "unknown"

_DECLARED_PERIOD_KEY = ["hospcode", "start_date", "stop_date"]
_SUBMISSION_KEY = [*_DECLARED_PERIOD_KEY, "export_stamp"]
_COMPARED_COLUMNS = ["date_serv", "price", *CODE_LIST_COLUMNS]


def submission_completeness(
    spark: SparkSession, source: Source, *, due: Period = DEFAULT_DUE_PERIOD
) -> DataFrame:
    """Report each facility's export coverage for every month that overlaps ``due``.

    A month is complete when the periods declared in the facility's files cover all of its days.
    """
    declared_periods = (
        get_accepted_rows(open_tables(spark, source))
        .groupBy(*_DECLARED_PERIOD_KEY, "file_id")
        .agg(F.min("received_at").alias("received_at"))
    )
    one_month = F.make_ym_interval(months=F.lit(1))
    months = F.sequence(
        date_literal(due.start.replace(day=1)), date_literal(due.stop), one_month
    )
    overlap_start = F.greatest("start_date", "month")
    overlap_end = F.least("stop_date", F.last_day("month"))

    def when_overlapping(value: Column) -> Column:
        return F.when(overlap_start <= overlap_end, value)

    # One bit per day of the month, so that overlapping periods count each day once.
    day_bitmask = (
        F.pow(2, F.day(overlap_end)) - F.pow(2, F.day(overlap_start) - 1)
    ).cast("long")
    days_covered = F.col("days_covered")
    coverage = (
        F.when(days_covered == F.day(F.last_day("month")), "complete")
        .when(days_covered == 0, "missing")
        .otherwise("partial")
    )
    return (
        declared_periods.withColumn("month", F.explode(months))
        .groupBy("hospcode", "month")
        .agg(
            zero_if_null(F.bit_count(F.bit_or(when_overlapping(day_bitmask)))).alias(
                "days_covered"
            ),
            F.count_distinct(when_overlapping(F.col("file_id"))).alias("n_files"),
            F.min(when_overlapping(F.col("received_at"))).alias("first_received"),
        )
        .withColumns({"coverage": coverage, "month": format_month("month")})
        .withColumnRenamed("month", "service_month")
    )


def resubmission_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the visits that a facility added, removed or changed when resubmitting a period.

    Each submission is compared with the previous one on service date, price and codes.
    """
    accepted = get_accepted_rows(
        open_tables(spark, source), "start_date", "stop_date", *_COMPARED_COLUMNS
    )
    visits = max_row_per_key(accepted, [*_SUBMISSION_KEY, "vn"], ["file_id", "row_no"])
    visits = materialize(visits, "submitted-visits")

    submission_window = Window.partitionBy(*_DECLARED_PERIOD_KEY).orderBy(
        "export_stamp"
    )
    adjacent_stamps = {
        "previous": F.lag("export_stamp").over(submission_window),
        "following": F.lead("export_stamp").over(submission_window),
    }
    submissions = visits.select(_SUBMISSION_KEY).distinct().withColumns(adjacent_stamps)

    # Each row is the new side of its own submission's diff and the old side of the next diff.
    def build_diff_side(
        stamp_column: str, previous_stamp_column: str, is_new: bool
    ) -> Column:
        return F.struct(
            F.col(stamp_column).alias("export_stamp"),
            F.col(previous_stamp_column).alias("previous_stamp"),
            F.lit(is_new).alias("is_new"),
        )

    diff_sides = F.array(
        build_diff_side("export_stamp", "previous", is_new=True),
        build_diff_side("following", "export_stamp", is_new=False),
    )
    compared_values = F.struct(*_COMPARED_COLUMNS)
    is_new = F.col("is_new")
    comparison_key = [*_SUBMISSION_KEY, "vn", "previous_stamp"]
    version_pairs = (
        join_lookup(visits, submissions, _SUBMISSION_KEY, "inner")
        .select(*_DECLARED_PERIOD_KEY, "vn", *_COMPARED_COLUMNS, F.inline(diff_sides))
        .dropna(subset=["export_stamp", "previous_stamp"])
        .groupBy(*comparison_key)
        .agg(
            F.max(F.when(~is_new, compared_values)).alias("old"),
            F.max(F.when(is_new, compared_values)).alias("new"),
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return version_pairs.filter(~F.equal_null("old", "new")).select(
        *comparison_key,
        change_type.alias("change_type"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )


def script_version_survey(spark: SparkSession, source: Source) -> DataFrame:
    """List the database and script versions that each facility has used for its exports.

    ``in_use`` flags the combination on the facility's latest row. ``outdated`` flags script versions
    that are unknown or older than the latest one used by any facility.
    """

    def normalize_version(column_name: str) -> Column:
        return F.coalesce(F.nullif(column_name, F.lit(MASK)), F.lit(UNKNOWN_VERSION))

    versions = materialize(
        get_accepted_rows(open_tables(spark, source))
        .groupBy(
            "hospcode",
            normalize_version("patient_fname").alias("db_version"),
            normalize_version("patient_lname").alias("script_version"),
        )
        .agg(
            F.count_distinct("file_id").alias("n_files"),
            F.min("export_stamp").alias("first_stamp"),
            F.max("export_stamp").alias("last_stamp"),
            F.max(F.struct(*RECENCY_COLUMNS)).alias("newest"),
        ),
        "versions",
    )
    script_version = F.col("script_version")
    latest_version = (
        versions.filter(script_version != UNKNOWN_VERSION)
        .agg(F.max(script_version))
        .scalar()
    )
    return versions.withColumns(
        {
            "in_use": F.col("newest")
            == F.max("newest").over(Window.partitionBy("hospcode")),
            "outdated": (script_version == UNKNOWN_VERSION)
            | (script_version < latest_version),
        }
    ).drop("newest")
