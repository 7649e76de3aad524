"""Build the central visit table, which holds the latest version of each visit from all facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.money import EXPORT_TOTAL_TYPE, zero_if_null, total
from visitledger.operators.dedupe import max_row_per_key
from visitledger.operators.joins import join_lookup
from visitledger.plans.inbox.conform import RECENCY_COLUMNS, get_accepted_rows
from visitledger.sources.schemas import CENTRAL_SCHEMA, VISIT_KEY
from visitledger.sources.tables import SERVICE_MONTH_COLUMN, Source, open_tables
from visitledger.sources.versioned import VersionedTable
from visitledger.sources.workspace import (
    cached,
    materialize,
    new_scratch_path,
    read_table,
    write_table,
)

_BATCH_LOG_SCHEMA = (
    "batch_month string, hospcode string, inserted long, updated long, stale long, "
    f"stored_visits long, stored_price {EXPORT_TOTAL_TYPE}"
)
_BATCH_FILES_SCHEMA = "batch_month string, file_id long, n_rows long"
_MERGE_ACTIONS = ["inserted", "updated", "stale"]


def newest_visits(accepted: DataFrame) -> DataFrame:
    """Return the latest row for each visit. Nulls are not filled from older rows."""
    return max_row_per_key(accepted, VISIT_KEY, RECENCY_COLUMNS)


def with_service_month(visits: DataFrame) -> DataFrame:
    return visits.withColumn(SERVICE_MONTH_COLUMN, format_month("date_serv"))


def repartition_by_month(visits: DataFrame) -> DataFrame:
    """Rebalance visits by service month so that each partition gets well-sized output files."""
    return with_service_month(visits).hint("rebalance", SERVICE_MONTH_COLUMN)


def central_table(
    spark: SparkSession, output_dir: str, writer: str = "batches"
) -> VersionedTable:
    """Open the versioned central table for batch appends. Reads return the latest row per visit."""
    path = f"{output_dir}/visits"
    return VersionedTable(spark, path, CENTRAL_SCHEMA, newest_visits, writer=writer)


def with_merge_action(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Label candidates ``inserted``, ``updated`` or ``stale``, adding the existing match as ``rival``."""
    existing_version = F.struct(
        F.struct(*RECENCY_COLUMNS).alias("rank"), "price"
    ).alias("rival")
    action = (
        F.when(F.col("rival").isNull(), "inserted")
        .when(F.struct(*RECENCY_COLUMNS) > F.col("rival.rank"), "updated")
        .otherwise("stale")
    )
    return candidates.join(
        existing.select(*VISIT_KEY, existing_version), VISIT_KEY, "left"
    ).withColumn("action", action)


def consolidate_visits(accepted: DataFrame) -> DataFrame:
    """Return the same rows as ``newest_visits`` plus row and version counts, in a single pass."""
    value_columns = (
        name for name in accepted.columns if name not in (*VISIT_KEY, *RECENCY_COLUMNS)
    )
    visits = accepted.groupBy(*VISIT_KEY).agg(
        F.max(F.struct(*RECENCY_COLUMNS, *value_columns)).alias("newest"),
        F.count("*").alias("n_rows"),
        F.size(F.collect_set("export_stamp")).cast("long").alias("n_versions"),
    )
    return visits.select(*VISIT_KEY, "newest.*", "n_rows", "n_versions")


def inbox_consolidate(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping and resubmitted exports into one table partitioned by service month.

    The row with the latest export timestamp is kept, so a late-arriving older export overwrites
    nothing. Visits missing from a newer file are retained. Returns the main columns of each stored
    visit, with the number of rows and versions received.
    """
    output_dir = output_dir or new_scratch_path(spark, "inbox")
    visits = repartition_by_month(
        consolidate_visits(get_accepted_rows(open_tables(spark, source)))
    )
    stored = write_table(visits, f"{output_dir}/central", [SERVICE_MONTH_COLUMN])
    return stored.select(
        *VISIT_KEY,
        "file_id",
        "row_no",
        "export_stamp",
        "date_serv",
        "pid",
        "cost",
        "price",
        "count_diag_use",
        "doctor_dm",
        "n_rows",
        "n_versions",
    )


def inbox_batch_upsert(
    spark: SparkSession,
    source: Source,
    *,
    through_month: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert received files into the central table, batched by arrival month.

    Each file is applied once, and a restart resumes after the last committed batch. Files added
    to an already processed month form a new batch for that month. Months after ``through_month``
    (``yyyy-MM``) are left for a later run. Returns the batch log per month and facility: counts of
    inserted, updated and stale visits, and the table totals after the month's last batch.
    """
    output_dir = output_dir or new_scratch_path(spark, "central")
    tables = open_tables(spark, source)
    target_table = central_table(spark, output_dir)

    def read_batch_metadata(name: str, schema: str) -> DataFrame:
        """Read committed batches only, as metadata is written pre-commit and overwritten on retry."""
        paths = [f"{output_dir}/{name}"] if target_table.next_batch else []
        metadata = read_table(spark, f"{schema}, batch long", *paths)
        return metadata.filter(F.col("batch") < target_table.next_batch)

    arrival_month = format_month("received_at").alias("batch_month")
    received_files = (
        tables["export_inbox"]
        .groupBy(arrival_month, "file_id")
        .agg(F.count("*").alias("n_rows"))
    )
    if through_month:
        received_files = received_files.filter(F.col("batch_month") <= through_month)
    applied_files = read_batch_metadata("files", _BATCH_FILES_SCHEMA).drop("batch")
    pending_files = materialize(received_files.subtract(applied_files), "unseen-files")

    accepted = get_accepted_rows(tables).select("*", arrival_month)
    pending_rows = join_lookup(
        accepted, pending_files, ["batch_month", "file_id"], "left_semi"
    )
    candidates = write_table(
        max_row_per_key(pending_rows, [*VISIT_KEY, "batch_month"], RECENCY_COLUMNS),
        new_scratch_path(spark, "candidates"),
        ["batch_month"],
    )
    for (month,) in sorted(pending_files.select("batch_month").distinct().collect()):
        batch_id = target_table.next_batch
        in_month = F.col("batch_month") == month
        existing = target_table.read(
            lambda df: df.select(*VISIT_KEY, *RECENCY_COLUMNS, "price")
        )
        with cached(
            with_merge_action(candidates.filter(in_month), existing)
        ) as classified:
            write_table(
                pending_files.filter(in_month), f"{output_dir}/files/batch={batch_id}"
            )
            write_table(
                _build_batch_log(classified, existing, month),
                f"{output_dir}/log/batch={batch_id}",
            )
            target_table.append(batch_id, classified.filter(F.col("action") != "stale"))

    log_by_month = read_batch_metadata("log", _BATCH_LOG_SCHEMA).groupBy(
        "batch_month", "hospcode"
    )
    return log_by_month.agg(
        *(F.sum(name).alias(name) for name in _MERGE_ACTIONS),
        *(
            F.max_by(name, "batch").alias(name)
            for name in ("stored_visits", "stored_price")
        ),
    )


def _build_batch_log(
    classified: DataFrame, existing: DataFrame, month: str
) -> DataFrame:
    action = F.col("action")
    price_change = F.when(
        action != "stale", zero_if_null("price") - zero_if_null("rival.price")
    )
    changes = classified.groupBy("hospcode").agg(
        *(F.count_if(action == name).alias(name) for name in _MERGE_ACTIONS),
        total(price_change, EXPORT_TOTAL_TYPE).alias("price_change"),
    )
    previous_totals = existing.groupBy("hospcode").agg(
        F.count("*").alias("visits"), F.sum("price").alias("price")
    )
    return changes.join(previous_totals, "hospcode", "left").select(
        F.lit(month).alias("batch_month"),
        "hospcode",
        "inserted",
        "updated",
        "stale",
        (zero_if_null("visits") + F.col("inserted")).alias("stored_visits"),
        (zero_if_null("price") + F.col("price_change"))
        .cast(EXPORT_TOTAL_TYPE)
        .alias("stored_price"),
    )
