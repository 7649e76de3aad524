"""Alerts for visits that have no principal diagnosis within a set time of arrival."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitledger.functions.codes import is_principal
from visitledger.functions.dates import timestamp_ntz_literal
from visitledger.functions.text import all_non_empty
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.versioned import VersionedTable
from visitledger.sources.workspace import cached, new_scratch_path
from visitledger.streaming.feeds import (
    DEFAULT_BATCHES,
    replay_in_order,
    start_update_stream,
)

_SCHEMA = "hospcode string, vn string, arrived_at timestamp_ntz, due_at timestamp_ntz"
_FEEDS = ["visit", "diagnosis"]

# The latest load time of each feed that has delivered rows, as a chronologically sortable string.
Watermarks = dict[str, str]


class FeedOutOfOrder(RuntimeError):
    """Raised when a feed delivers rows older than its watermark, which may invalidate alerts."""


def open_alerts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/alerts", _SCHEMA)


def open_pending_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the table of uncoded visits whose deadline has not passed yet."""
    return VersionedTable(spark, f"{output_dir}/pending", _SCHEMA)


def start_uncoded_visit_alerts(
    visits: DataFrame,
    diagnoses: DataFrame,
    output_dir: str,
    *,
    due_hours: int = 168,
    accept_backlog: bool = False,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the alert query over visit and diagnosis streams, each ordered by ``loaded_at``.

    A watermarked outer join would evict a diagnosis that arrived long before its visit, and would
    treat a re-sent visit as new. Instead, the state tracks when each visit first arrived and when
    it was first coded. Uncoded visits stay in a small pending table until both feeds' watermarks
    pass their deadline, so a stalled feed delays alerts but never causes false positives.

    A row older than its feed's watermark fails the query. Set ``accept_backlog`` if all such rows
    arrive in one batch, e.g. when backfilling a new facility; the query then fails only if they
    invalidate an existing alert.
    """
    spark = visits.sparkSession
    alerts = open_alerts_table(spark, output_dir)
    pending = open_pending_table(spark, output_dir)

    loaded_at = F.col("loaded_at")
    coding_time = F.when(is_principal("diagtype") & all_non_empty("icd10"), loaded_at)
    events = visits.select(*VISIT_KEY, loaded_at.alias("visit")).unionByName(
        diagnoses.select(
            *VISIT_KEY, loaded_at.alias("diagnosis"), coding_time.alias("coding")
        ),
        allowMissingColumns=True,
    )
    relevant_events = events.filter(
        all_non_empty("vn") & F.coalesce("visit", "coding").isNotNull()
    )
    visit_state = relevant_events.groupBy(*VISIT_KEY).agg(
        F.min("visit").alias("arrived_at"),
        (F.min("visit") + F.expr(f"INTERVAL {due_hours:d} HOURS")).alias("due_at"),
        F.min("coding").alias("coded_at"),
    )
    # Any row can advance its feed's watermark, so all load times bypass the stateful aggregation.
    updates = visit_state.unionByName(events.select(_FEEDS), allowMissingColumns=True)

    def emit_overdue_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if pending.has_applied(batch_id):
            return
        watermarks, has_late_rows = _advance_watermarks(pending.notes, batch_df)
        updated_visits = batch_df.filter(F.col("arrived_at").isNotNull())
        unchanged_pending = pending.read().join(updated_visits, VISIT_KEY, "left_anti")
        is_coded_on_time = F.coalesce(
            F.col("coded_at") <= F.col("due_at"), F.lit(False)
        )
        uncoded = updated_visits.filter(~is_coded_on_time).select(
            unchanged_pending.columns
        )

        with cached(unchanged_pending.unionByName(uncoded)) as candidates:
            overdue = candidates.filter(_is_overdue(watermarks))
            if has_late_rows:
                existing_alerts = alerts.read().join(
                    updated_visits, VISIT_KEY, "left_semi"
                )
                if (
                    not accept_backlog
                    or not existing_alerts.subtract(uncoded).isEmpty()
                ):
                    raise FeedOutOfOrder(
                        f"batch {batch_id} has rows from before {pending.notes}"
                    )
                new_alerts = overdue.join(existing_alerts, VISIT_KEY, "left_anti")
            else:
                new_alerts = overdue.filter(~_is_overdue(pending.notes))
            # Commit alerts first, so a retry after a failure between the writes finds them stored.
            alerts.append(batch_id, new_alerts)
            pending.replace(
                batch_id, candidates.filter(~_is_overdue(watermarks)), watermarks
            )

    return start_update_stream(
        updates, emit_overdue_alerts, output_dir, trigger_interval
    )


def stream_uncoded_visit_alerts(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream visits and diagnoses, and alert on visits without a principal diagnosis after a week.

    Each alert is appended once and is not retracted by a later diagnosis. A rerun
    fails if the source has new backdated rows that invalidate a stored alert.
    """
    output_dir = output_dir or new_scratch_path(spark, "uncoded-visits")
    columns = {"ovst": VISIT_KEY, "ovstdiag": [*VISIT_KEY, "icd10", "diagtype"]}
    for streams in replay_in_order(
        open_tables(spark, source), columns, output_dir, batches
    ):
        start_uncoded_visit_alerts(
            *streams, output_dir, accept_backlog=True
        ).awaitTermination()
    return open_alerts_table(spark, output_dir).read()


def _advance_watermarks(
    watermarks: Watermarks, batch_df: DataFrame
) -> tuple[Watermarks, bool]:
    """Return the updated watermarks and whether the batch has rows older than the previous ones."""
    bounds_df = batch_df.agg(
        *(F.array(F.min(feed), F.max(feed)).cast("array<string>") for feed in _FEEDS)
    )
    bounds_by_feed = {
        feed: bounds for feed, bounds in zip(_FEEDS, bounds_df.first()) if bounds[0]
    }
    has_late_rows = any(
        min_ts < watermarks.get(feed, min_ts)
        for feed, (min_ts, _) in bounds_by_feed.items()
    )
    new_watermarks = {
        feed: max(max_ts, watermarks.get(feed, max_ts))
        for feed, (_, max_ts) in bounds_by_feed.items()
    }
    return watermarks | new_watermarks, has_late_rows


def _is_overdue(watermarks: Watermarks) -> Column:
    if len(watermarks) < len(_FEEDS):
        return F.lit(False)
    return F.col("due_at") < timestamp_ntz_literal(min(watermarks.values()))
