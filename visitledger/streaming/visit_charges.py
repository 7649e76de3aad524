"""Incrementally match charge lines to their visits as both streams arrive.

A stream-stream join would pair every arrival of a visit with every one of its lines in a single
task. Instead, each batch is pre-aggregated to one row per visit and load time. An arrival's totals
are the difference of two cumulative sums over that timeline, so the cost stays linear per visit.
"""

import math
from collections.abc import Callable
from datetime import timedelta
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitledger.functions.dates import epoch_micros, week_start
from visitledger.functions.money import LEDGER_TOTAL_TYPE, zero_if_null, total
from visitledger.functions.text import all_non_empty
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.versioned import VersionedTable
from visitledger.sources.workspace import cached, new_scratch_path
from visitledger.streaming.feeds import DEFAULT_BATCHES, replay_in_order, start

_TIMELINE_KEY = [*VISIT_KEY, "loaded_at"]
_TIMELINE_SCHEMA = (
    "hospcode string, vn string, loaded_at timestamp_ntz, arrival boolean, n_lines long, "
    f"price {LEDGER_TOTAL_TYPE}, week date"
)
_MATCHES_SCHEMA = (
    "hospcode string, vn string, arrived_at timestamp_ntz, n_lines long, "
    f"price {LEDGER_TOTAL_TYPE}, last_line_at timestamp_ntz"
)
_SUM_COLUMNS = ["n_lines", "price", "new_lines", "new_price"]
_LATEST_TIME_COLUMNS = ["last_line_at", "last_new_at"]
_NUM_PHASES = 1024


def start_visit_charges(
    visits: DataFrame,
    charge_lines: DataFrame,
    output_dir: str,
    *,
    within: timedelta = timedelta(hours=168),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that matches charge lines to visits and appends each batch's delta per arrival.

    The timeline is partitioned by week, and each batch reads only its own visits from the weeks
    in the match window. Late rows are never dropped, and batch cost does not grow with history.
    """
    spark = visits.sparkSession
    timeline = VersionedTable(
        spark, f"{output_dir}/timeline", _TIMELINE_SCHEMA, partition_by=["week"]
    )
    matches = open_visit_charges_table(spark, output_dir)
    events = visits.select(*_TIMELINE_KEY, F.lit(True), F.lit(0), F.lit(None)).union(
        charge_lines.select(*_TIMELINE_KEY, F.lit(False), F.lit(1), "sum_price")
    )
    events = events.toDF(*_TIMELINE_KEY, "arrival", "n_lines", "price").filter(
        all_non_empty("vn")
    )
    tolerance_weeks = math.ceil(within / timedelta(weeks=1))
    week_offsets = [
        timedelta(weeks=weeks) for weeks in range(-tolerance_weeks, tolerance_weeks + 1)
    ]

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        if timeline.has_applied(batch_id):
            return
        batch_weeks = [
            week for (week,) in batch_df.select(_load_week()).distinct().collect()
        ]
        partition_filter = F.col("week").isin(
            {week + offset for week in batch_weeks for offset in week_offsets}
        )
        history = timeline.read().filter(partition_filter).drop("week")
        history = history.join(
            batch_df.select(VISIT_KEY).distinct(), VISIT_KEY, "left_semi"
        )
        with cached(_merge_timeline(history, batch_df)) as merged_timeline:
            # Commit matches first, so a retry after a failure between the writes finds them stored.
            matches.append(batch_id, _find_new_matches(merged_timeline, within))
            delta_columns = {
                "n_lines": F.col("new_lines"),
                "price": F.col("new_price"),
                "week": _load_week(),
            }
            timeline.append(
                batch_id, merged_timeline.filter("changed").withColumns(delta_columns)
            )

    return start(
        events.writeStream.foreachBatch(match_batch), output_dir, trigger_interval
    )


def open_visit_charges_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the table of matches aggregated per arrival, including totals that may still change."""

    def aggregate_matches(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*VISIT_KEY, "arrived_at").agg(
            F.sum("n_lines").alias("n_lines"),
            total("price").alias("price"),
            F.max("last_line_at").alias("last_line_at"),
        )

    return VersionedTable(
        spark, f"{output_dir}/matches", _MATCHES_SCHEMA, aggregate_matches
    )


def stream_visit_charges(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream visits and charge lines, and sum the lines loaded within a week of each visit.

    Either side may arrive first. A visit re-sent later counts as a new arrival with its own total.
    """
    output_dir = output_dir or new_scratch_path(spark, "visit-charges")
    columns = {"ovst": VISIT_KEY, "opitemrece": [*VISIT_KEY, "sum_price"]}
    for streams in replay_in_order(
        open_tables(spark, source), columns, output_dir, batches
    ):
        start_visit_charges(*streams, output_dir).awaitTermination()
    return open_visit_charges_table(spark, output_dir).read()


def _load_week() -> Column:
    return week_start(F.to_date("loaded_at"))


def _merge_timeline(history: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Aggregate to one row per visit and load time, with overall totals and this batch's deltas."""
    is_new = F.col("new")
    return (
        batch_df.withColumn("new", F.lit(True))
        .unionByName(history.withColumn("new", F.lit(False)))
        .groupBy(*_TIMELINE_KEY)
        .agg(
            F.bool_or("arrival").alias("arrival"),
            F.sum("n_lines").alias("n_lines"),
            total("price").alias("price"),
            F.bool_or(is_new).alias("changed"),
            F.bool_or(F.col("arrival") & ~is_new).alias("known_arrival"),
            F.sum(F.when(is_new, F.col("n_lines"))).alias("new_lines"),
            total(F.when(is_new, F.col("price"))).alias("new_price"),
        )
    )


def _find_new_matches(timeline: DataFrame, within: timedelta) -> DataFrame:
    """Match new arrivals to all lines in their match window, and known arrivals to new lines only.

    Time is bucketed into blocks, and blocks that are ``within`` apart share a phase. Both ends of
    an arrival's match window fall in its own phase, so rows are only sorted within a phase. The
    blocks in between contribute their pre-aggregated totals.
    """
    tolerance_micros = within // timedelta(microseconds=1)
    offset = F.pmod("micros", F.lit(tolerance_micros))
    phase = F.floor(offset * _NUM_PHASES / tolerance_micros)
    bucketed = timeline.withColumn("micros", epoch_micros("loaded_at")).withColumns(
        {
            "phase": phase,
            "block": F.round((F.col("micros") - offset) / tolerance_micros).cast("long")
            * _NUM_PHASES
            + phase,
            "last_line_at": F.when(F.col("n_lines") > 0, F.col("loaded_at")),
            "last_new_at": F.when(F.col("new_lines") > 0, F.col("loaded_at")),
        }
    )
    block_totals = bucketed.groupBy(*VISIT_KEY, "block").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in _SUM_COLUMNS),
        *(F.max(name).alias(name) for name in _LATEST_TIME_COLUMNS),
    )
    block_aggs = _range_window_aggregates(
        Window.partitionBy(*VISIT_KEY).orderBy("block"), _NUM_PHASES - 1
    )
    interior_totals = block_totals.select(
        *VISIT_KEY,
        "block",
        *(
            (block_aggs[name] - F.col(name)).alias(f"between_{name}")
            for name in _SUM_COLUMNS
        ),
        *(block_aggs[name].alias(f"between_{name}") for name in _LATEST_TIME_COLUMNS),
    )
    phase_aggs = _range_window_aggregates(
        Window.partitionBy(*VISIT_KEY, "phase").orderBy("micros"), tolerance_micros
    )
    arrivals = (
        bucketed.withColumns(phase_aggs)
        .filter("arrival")
        .join(interior_totals, [*VISIT_KEY, "block"])
    )

    def compute_delta(
        all_col: str, new_col: str, combine: Callable[[Column, Column], Column]
    ) -> Column:
        combined = {
            name: combine(F.col(name), F.col(f"between_{name}"))
            for name in (all_col, new_col)
        }
        return F.when(F.col("known_arrival"), combined[new_col]).otherwise(
            combined[all_col]
        )

    return arrivals.select(
        *VISIT_KEY,
        F.col("loaded_at").alias("arrived_at"),
        compute_delta("n_lines", "new_lines", add).alias("n_lines"),
        compute_delta("price", "new_price", add).cast(LEDGER_TOTAL_TYPE).alias("price"),
        compute_delta("last_line_at", "last_new_at", F.greatest).alias("last_line_at"),
    ).filter(F.col("n_lines") > 0)


def _range_window_aggregates(
    window_spec: WindowSpec, tolerance: int
) -> dict[str, Column]:
    """Return sums within ``tolerance`` of each row, and the latest times up to the range's end."""
    through_end = window_spec.rangeBetween(Window.unboundedPreceding, tolerance)
    before_start = window_spec.rangeBetween(Window.unboundedPreceding, -tolerance - 1)
    sums = {
        name: zero_if_null(F.sum(name).over(through_end))
        - zero_if_null(F.sum(name).over(before_start))
        for name in _SUM_COLUMNS
    }
    return sums | {name: F.max(name).over(through_end) for name in _LATEST_TIME_COLUMNS}
