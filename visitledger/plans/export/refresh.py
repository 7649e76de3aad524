"""Incrementally refresh a stored export with late-arriving rows.

Half of the tables have no load timestamp, so a refresh cannot rely on a watermark. Instead, it
stores a checksum of the source rows for each visit, each patient and each facility's lookup tables,
and rebuilds the visits that depend on a changed entity.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitledger.functions.dates import timestamp_ntz_literal
from visitledger.operators.checksums import CHECKSUM_SCHEMA, checksum_aggregates
from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import FIXED_STAMP, RunStamp, changed_column_names
from visitledger.plans.export.visits import filter_to_visit_range
from visitledger.sources.export_store import EXPORT_KEY, ParquetExportStore
from visitledger.sources.run_log import LogRecord, RunLog
from visitledger.sources.schemas import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    FACILITY_TABLES,
    ROW_KEY,
    SERVICE_DATE_COLUMNS,
    VISIT_KEY,
    with_text_columns,
)
from visitledger.sources.tables import Source, Tables, has_repaired_keys, open_tables
from visitledger.sources.versioned import VersionedTable, last_write_wins
from visitledger.sources.workspace import (
    materialize,
    new_scratch_path,
    read_table,
    write_table,
)

_CHANGE_COLUMNS = ["change_type", "changed_columns", "old_price"]
_CHANGES_SCHEMA = with_text_columns(EXPORT_SCHEMA, *_CHANGE_COLUMNS)

# Entity type of a source row, by key column. All other rows are facility-level lookup data.
_ENTITY_TYPE_BY_KEY = {"vn": "visit", "hn": "patient", "patient_hn": "patient"}
_ENTITY_KEY = ["hospcode", "owner"]
_INPUT_CHECKSUMS_SCHEMA = (
    f"hospcode string, owner string, {CHECKSUM_SCHEMA}, loaded_at timestamp_ntz"
)


def get_tables_as_of(tables: Tables, as_of: datetime) -> Tables:
    """Return the tables as of an earlier time. Tables without a load timestamp are not filtered."""
    return tables.narrowed(
        lambda name, df: (
            df.filter(~_is_loaded_since(as_of)) if name in SERVICE_DATE_COLUMNS else df
        )
    )


def compute_input_checksums(tables: Tables, period: Period) -> DataFrame:
    """Compute the checksum and latest load time of the export's input rows per entity (``owner``)."""

    def hash_rows(name: str) -> DataFrame:
        df = (
            tables.within(name, period)
            if name in SERVICE_DATE_COLUMNS
            else tables[name]
        )
        if name not in SERVICE_DATE_COLUMNS and ROW_KEY[name] == "vn":
            df = filter_to_visit_range(tables.within("ovst", period), df)
        loaded_at = F.col("loaded_at") if name in SERVICE_DATE_COLUMNS else F.lit(None)
        row_hash = F.xxhash64(F.lit(name), *df.columns).alias("row")
        return df.select(
            "hospcode",
            _entity_id(ROW_KEY[name]),
            row_hash,
            loaded_at.alias("loaded_at"),
        )

    by_entity = union_by_name(map(hash_rows, FACILITY_TABLES)).groupBy(*_ENTITY_KEY)
    return by_entity.agg(
        *checksum_aggregates("row"), F.max("loaded_at").alias("loaded_at")
    )


def rebuild_affected_visits(
    tables: Tables, period: Period, stamp: RunStamp, entities: DataFrame
) -> DataFrame:
    """Build export rows for only the visits that depend on the given entities."""
    dependencies = F.explode(F.array(*map(_entity_id, ["vn", "hn", "icode"]))).alias(
        "owner"
    )
    visits = tables.within("ovst", period).select(*VISIT_KEY, dependencies)
    affected_keys = (
        join_lookup(visits, entities, _ENTITY_KEY, "left_semi")
        .select(VISIT_KEY)
        .distinct()
    )
    affected_keys = materialize(affected_keys, "touched")

    def filter_to_affected_visits(_: str, df: DataFrame) -> DataFrame:
        return (
            join_lookup(df, affected_keys, VISIT_KEY, "left_semi")
            if "vn" in df.columns
            else df
        )

    return build_export(tables.narrowed(filter_to_affected_visits), period, stamp)


def detect_changed_rows(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rebuilt rows that are new or differ from the stored rows, with change metadata.

    An existing visit keeps the run stamps from its original export.
    """
    previous = stored.select(*EXPORT_KEY, F.struct(*EXPORT_COLUMNS).alias("old"))
    is_new = F.col("old").isNull()
    changed_columns = changed_column_names(F.struct(*EXPORT_COLUMNS), F.col("old"))
    return (
        rebuilt.join(previous, EXPORT_KEY, "left")
        .withColumns(
            {name: F.coalesce(f"old.{name}", name) for name in FIXED_STAMP.cells()}
        )
        .select(
            *EXPORT_COLUMNS,
            F.when(is_new, "inserted").otherwise("updated").alias("change_type"),
            F.when(~is_new, changed_columns).alias("changed_columns"),
            F.col("old.price").alias("old_price"),
        )
        .filter(
            (F.col("change_type") == "inserted") | F.col("changed_columns").isNotNull()
        )
    )


def export_late_row_refresh(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    facilities: Sequence[str] | None = None,
    stamp: RunStamp | None = None,
    loose_keys: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the visits affected by late-arriving source rows into a stored export.

    A facility missing from ``output_dir`` is first exported as of the run time of ``stamp``, using
    ``loose_keys`` if set. An existing facility keeps its key matching mode. Returns every refreshed
    visit marked as inserted, updated or unchanged, with the columns that changed.
    """
    tables = open_tables(spark, source).of_facilities(facilities)
    store = ParquetExportStore(spark, output_dir or new_scratch_path(spark, "refresh"))
    refresh = _IncrementalRefresh(store, tables, period, stamp or RunStamp())
    changes = refresh.run(loose_keys or has_repaired_keys(spark, source))

    is_unchanged = F.col("change_type").isNull()
    return (
        store.read(period, facilities)
        .join(changes.select(*EXPORT_KEY, *_CHANGE_COLUMNS), EXPORT_KEY, "left")
        .select(
            *EXPORT_KEY,
            F.coalesce("change_type", F.lit("unchanged")).alias("change_type"),
            "changed_columns",
            "pdx",
            "list_diag_code",
            "list_procedure_code",
            "price",
            F.when(is_unchanged, F.col("price"))
            .otherwise(F.col("old_price"))
            .alias("old_price"),
        )
    )


class _IncrementalRefresh:
    """A checkpointed refresh. If interrupted, the next run resumes it, then checks for new changes."""

    def __init__(
        self, store: ParquetExportStore, tables: Tables, period: Period, stamp: RunStamp
    ) -> None:
        self._store = store
        self._tables = tables
        self._period = period
        self._stamp = stamp
        self._spark = store.spark
        root = f"{store.folder}/_refresh/{period.label}"
        self._seen = VersionedTable(
            self._spark,
            f"{root}/inputs",
            _INPUT_CHECKSUMS_SCHEMA,
            last_write_wins(_ENTITY_KEY),
        )
        self._work_dir = f"{root}/{self._seen.next_batch:06d}"
        self._log = RunLog(self._spark, f"{self._work_dir}/_steps")
        self._just_stored: list[str] = []

    def run(self, loose_keys: bool) -> DataFrame:
        """Run the refresh and return the inserted and updated rows."""
        is_resumed = self._log.has("compare")
        missing_facilities = self._log.run_once("inspect", self._inspect)["lacking"]
        if missing_facilities:
            self._log.run_once(
                "original", lambda: self._store_original(missing_facilities, loose_keys)
            )
        if self._log.run_once("compare", self._compare)["changed_visits"]:
            # Stage all merged facilities before overwriting any of them in the store.
            self._log.run_once("merge", self._merge)
            self._log.run_once("publish", self._publish)
        self._seen.append(
            self._seen.next_batch, self._read("inputs", _INPUT_CHECKSUMS_SCHEMA)
        )

        changes = self._read("changes", _CHANGES_SCHEMA)
        if not is_resumed:
            return changes
        new_changes = _IncrementalRefresh(
            self._store, self._tables, self._period, self._stamp
        ).run(loose_keys)
        return changes.unionByName(new_changes.join(changes, EXPORT_KEY, "left_anti"))

    def _inspect(self) -> LogRecord:
        stored_facilities = self._store.facilities(self._period)
        return {
            "lacking": sorted(set(self._tables.facilities()) - set(stored_facilities))
        }

    def _store_original(
        self, missing_facilities: list[str], loose_keys: bool
    ) -> LogRecord:
        self._store.note_keys(self._period, lambda: missing_facilities, loose_keys)
        snapshot = get_tables_as_of(
            self._matched().of_facilities(missing_facilities), self._stamp.run_time
        )
        self._store.write(build_export(snapshot, self._period, self._stamp))
        self._just_stored = missing_facilities
        return {}

    def _compare(self) -> LogRecord:
        tables = self._matched()
        stored = self._store.read(self._period)
        checksums = compute_input_checksums(tables, self._period)
        new_checksums = checksums.join(
            self._seen.read(), [*_ENTITY_KEY, "n_rows", "checksum"], "left_anti"
        )
        changed_entities = write_table(
            new_checksums, f"{self._work_dir}/inputs"
        ).filter(
            ~F.col("hospcode").isin(self._just_stored)
            | _is_loaded_since(self._stamp.run_time)
        )
        rebuilt = read_table(self._spark, EXPORT_SCHEMA)
        if n_changed_entities := changed_entities.count():
            stamp = RunStamp.oldest_in(stored) or self._stamp
            rebuilt = rebuild_affected_visits(
                tables, self._period, stamp, changed_entities
            )
        changes = write_table(
            detect_changed_rows(rebuilt, stored), f"{self._work_dir}/changes"
        )
        return {"changed_inputs": n_changed_entities, "changed_visits": changes.count()}

    def _merge(self) -> LogRecord:
        changed = self._read("changes", EXPORT_SCHEMA)
        facilities = changed.select("hospcode").distinct()
        affected = join_lookup(
            self._store.read(self._period), facilities, ["hospcode"], "semi"
        )
        unchanged = affected.join(changed, EXPORT_KEY, "left_anti")
        write_table(changed.unionByName(unchanged), f"{self._work_dir}/merged")
        return {}

    def _publish(self) -> LogRecord:
        self._store.write(self._read("merged", EXPORT_SCHEMA))
        return {}

    def _matched(self) -> Tables:
        loose_facilities = self._store.loose_facilities(self._period)
        return (
            self._tables.with_loose_keys(loose_facilities)
            if loose_facilities
            else self._tables
        )

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return read_table(self._spark, schema, f"{self._work_dir}/{name}")


def _entity_id(key: str) -> Column:
    entity_type = _ENTITY_TYPE_BY_KEY.get(key)
    return (
        F.concat_ws(":", F.lit(entity_type), key) if entity_type else F.lit("lists")
    ).alias("owner")


def _is_loaded_since(cutoff: datetime) -> Column:
    return F.col("loaded_at") >= timestamp_ntz_literal(cutoff)
