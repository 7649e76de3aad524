"""Version history (SCD Type 2) of visit headers that facilities resubmit with corrections."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import timestamp_ntz_literal
from visitledger.functions.text import all_non_empty
from visitledger.operators.checksums import CHECKSUM_SCHEMA, checksum_aggregates
from visitledger.operators.dedupe import max_row_per_key, min_row_per_key
from visitledger.operators.history import build_version_history
from visitledger.operators.joins import join_lookup
from visitledger.plans.export.layout import FIXED_STAMP
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.versioned import VersionedTable, last_write_wins
from visitledger.sources.workspace import materialize, new_scratch_path

TRACKED_COLUMNS = ["hn", "vstdate", "pttype", "hospmain", "hospsub"]

_VERSION_KEY = [*VISIT_KEY, "version_no"]
_LOAD_KEY = ["hospcode", "day"]
_HISTORY_SCHEMA = (
    "hospcode string, vn string, version_no int, hn string, vstdate date, pttype string, "
    "hospmain string, hospsub string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


class VisitHistory:
    """Stores visit versions and a checksum of the merged loads per facility and day.

    A version removed by a late-arriving row is overwritten by a tombstone with null ``valid_from``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(
            spark, f"{folder}/versions", _HISTORY_SCHEMA, last_write_wins(_VERSION_KEY)
        )
        loads_schema = f"hospcode string, day date, {CHECKSUM_SCHEMA}"
        self._merged = VersionedTable(spark, f"{folder}/loads", loads_schema)

    def read(self) -> DataFrame:
        return self._table.read().dropna(subset="valid_from")

    def merge(self, visit_rows: DataFrame) -> None:
        """Rebuild the versions of all visits in new or changed loads, regardless of load date."""
        source_rows = visit_rows.filter(all_non_empty("vn")).select(
            *VISIT_KEY, "loaded_at", *TRACKED_COLUMNS
        )
        dated_rows = source_rows.withColumn("day", F.to_date("loaded_at"))
        load_checksums = dated_rows.groupBy(*_LOAD_KEY).agg(
            *checksum_aggregates(*source_rows.columns)
        )
        new_loads = materialize(
            load_checksums.subtract(self._merged.read()), "new-loads"
        )
        if new_loads.isEmpty():
            return
        affected_keys = (
            join_lookup(dated_rows, new_loads, _LOAD_KEY, "left_semi")
            .select(VISIT_KEY)
            .distinct()
        )
        affected_keys = materialize(affected_keys, "touched")

        def filter_affected(df: DataFrame) -> DataFrame:
            return join_lookup(df, affected_keys, VISIT_KEY, "left_semi")

        # Reconstruct earlier loads from the stored versions, as the source may no longer have them.
        stored_versions = self._table.read(filter_affected).dropna(subset="valid_from")
        earlier_rows = stored_versions.select(
            *VISIT_KEY, F.col("valid_from").alias("loaded_at"), *TRACKED_COLUMNS
        )
        versions = _build_versions(
            filter_affected(source_rows).unionByName(earlier_rows)
        )
        versions_and_tombstones = versions.unionByName(
            stored_versions.select(_VERSION_KEY), allowMissingColumns=True
        )
        # A failure between the two appends is safe: merging the same visits again is idempotent.
        self._table.append(
            self._table.next_batch,
            max_row_per_key(versions_and_tombstones, _VERSION_KEY),
        )
        self._merged.append(self._merged.next_batch, new_loads)


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each visit that was current at ``as_of``."""
    is_expired = F.coalesce(
        F.col("valid_to") <= timestamp_ntz_literal(as_of), F.lit(False)
    )
    return history.filter(
        (F.col("valid_from") <= timestamp_ntz_literal(as_of)) & ~is_expired
    )


def visit_version_history(
    spark: SparkSession,
    source: Source,
    *,
    commit_at: Sequence[datetime] = (FIXED_STAMP.run_time,),
    output_dir: str | None = None,
) -> DataFrame:
    """Record every version of each visit header with its validity interval.

    Resubmitting unchanged content creates no new version. Only visits from loads not yet merged
    are written. Loads are merged incrementally, up to each ``commit_at`` timestamp and then through
    the latest load. A restart resumes after the last commit. Returns the full history.
    """
    history = VisitHistory(spark, output_dir or new_scratch_path(spark, "history"))
    visit_rows = open_tables(spark, source)["ovst"]
    for cutoff in sorted(commit_at):
        history.merge(
            visit_rows.filter(F.col("loaded_at") < timestamp_ntz_literal(cutoff))
        )
    history.merge(visit_rows)
    return history.read()


def _build_versions(df: DataFrame) -> DataFrame:
    """Build visit versions, sorting only resubmitted visits since nearly all are submitted once."""
    deduplicated = materialize(min_row_per_key(df, [*VISIT_KEY, "loaded_at"]), "sent")
    resubmitted_keys = materialize(
        deduplicated.groupBy(*VISIT_KEY).count().filter(F.col("count") > 1),
        "sent-again",
    )
    submitted_once = join_lookup(
        deduplicated, resubmitted_keys, VISIT_KEY, "left_anti"
    ).withColumn("version_no", F.lit(1))
    resubmitted = join_lookup(
        deduplicated, resubmitted_keys, VISIT_KEY, "left_semi"
    ).withColumn("step", F.lit(1))
    return build_version_history(
        resubmitted, VISIT_KEY, "loaded_at", TRACKED_COLUMNS, "step"
    ).unionByName(
        submitted_once.withColumnRenamed("loaded_at", "valid_from"),
        allowMissingColumns=True,
    )
