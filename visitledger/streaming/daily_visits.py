"""Daily visit and patient counts, updated incrementally as visit rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitledger.functions.money import zero_if_null
from visitledger.functions.text import all_non_empty
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.versioned import VersionedTable
from visitledger.sources.workspace import new_scratch_path
from visitledger.streaming.feeds import DEFAULT_BATCHES, replay, start_update_stream

_FACILITY_DAY_KEY = ["hospcode", "vstdate"]
_SCHEMA = "hospcode string, vstdate date, visits long, patients long, last_loaded_at timestamp_ntz"


def open_daily_visits_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/days", _SCHEMA, _merge_daily_counts)


def start_daily_visits(
    visits: DataFrame, output_dir: str, *, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily counts from a stream of visit rows.

    Streaming has no exact distinct count, so visit and patient IDs are statefully deduplicated per
    day and each batch appends its count of new IDs. State is partitioned by these IDs, so a busy
    facility is not a hot key. Load times bypass the state store. There is no watermark, so late
    rows are never dropped.
    """
    valid_visits = visits.filter(all_non_empty("vn") & F.col("vstdate").isNotNull())
    id_type = F.col("kind")
    count_increments = (
        valid_visits.unpivot(_FACILITY_DAY_KEY, ["vn", "hn"], "kind", "number")
        .filter(all_non_empty("number"))
        .dropDuplicates()
        .select(
            *_FACILITY_DAY_KEY,
            F.when(id_type == "vn", 1).alias("visits"),
            F.when(id_type == "hn", 1).alias("patients"),
        )
    )
    load_times = valid_visits.select(
        *_FACILITY_DAY_KEY, F.col("loaded_at").alias("last_loaded_at")
    )
    table = open_daily_visits_table(visits.sparkSession, output_dir)
    return start_update_stream(
        count_increments.unionByName(load_times, allowMissingColumns=True),
        lambda rows, batch_id: table.append(batch_id, _merge_daily_counts(rows)),
        output_dir,
        trigger_interval,
    )


def stream_daily_visits(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the visit rows into exact daily counts per facility. Duplicate rows count once."""
    output_dir = output_dir or new_scratch_path(spark, "daily-visits")
    columns = [*_FACILITY_DAY_KEY, "vn", "hn"]
    visits = replay(open_tables(spark, source), "ovst", columns, output_dir, batches)
    start_daily_visits(visits, output_dir).awaitTermination()
    return open_daily_visits_table(spark, output_dir).read()


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_FACILITY_DAY_KEY).agg(
        zero_if_null(F.sum("visits")).alias("visits"),
        zero_if_null(F.sum("patients")).alias("patients"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
