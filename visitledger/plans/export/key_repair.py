"""Normalise join keys that differ only in case or trailing spaces."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.text import normalise_join_key
from visitledger.operators.joins import union_by_name
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import FIXED_STAMP, changed_column_names
from visitledger.session import run_concurrently
from visitledger.sources import files
from visitledger.sources.export_store import EXPORT_KEY
from visitledger.sources.schemas import EXPORT_COLUMNS, FACILITY_TABLES, LOCAL_KEYS
from visitledger.sources.tables import REPAIR_LOG, Tables, table_path
from visitledger.sources.workspace import new_scratch_path, write_table

logger = logging.getLogger(__name__)


def source_key_repair(
    spark: SparkSession,
    raw_dir: str,
    *,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the tables with normalised join keys and report the affected export rows.

    Facility databases treat ``dr1 `` and ``DR1`` as equal; Spark does not. This job strips trailing
    spaces and uppercases a-z in every key. No rows are dropped, and the raw tables are unchanged.
    ``<output_dir>/repaired`` can be used as the source for any job and includes a log of repair
    counts per table and column. Exports built from it record that their keys were repaired.

    Returns the period's gained, lost and changed visits, with the columns that changed.
    """
    repaired_dir = f"{output_dir or new_scratch_path(spark, 'key-repair')}/repaired"
    if files.is_same_path(spark, repaired_dir, raw_dir):
        raise ValueError("the repaired tables would replace the given ones")
    raw = Tables.in_folder(spark, raw_dir)
    normalised = raw.with_loose_keys()

    # The inbox has no local keys, but is copied because the month-end run needs it.
    inbox = (
        ["export_inbox"]
        if files.exists(spark, table_path(raw_dir, "export_inbox"))
        else []
    )
    table_names = [*FACILITY_TABLES, *inbox]
    run_concurrently(
        spark,
        lambda name: write_table(normalised[name], table_path(repaired_dir, name)),
        table_names,
    )
    repair_log = write_table(count_repaired_cells(raw), f"{repaired_dir}/{REPAIR_LOG}")
    for table, column, n_cells in sorted(repair_log.collect()):
        logger.info("%s.%s: %d cells repaired", table, column, n_cells)

    repaired = Tables.in_folder(spark, repaired_dir)
    return _diff_exports(
        *(build_export(tables, period, FIXED_STAMP) for tables in (repaired, raw))
    )


def count_repaired_cells(tables: Tables) -> DataFrame:
    """Count the ``cells`` changed by key normalisation per ``table_name`` and ``column_name``."""

    def count_for_table(name: str) -> DataFrame:
        keys = [key for key in tables[name].columns if key in LOCAL_KEYS]
        counts = tables[name].agg(
            *(F.count_if(normalise_join_key(k) != F.col(k)).alias(k) for k in keys)
        )
        return counts.unpivot(
            F.lit(name).alias("table_name"), keys, "column_name", "cells"
        )

    return union_by_name(map(count_for_table, FACILITY_TABLES))


def _diff_exports(after: DataFrame, before: DataFrame) -> DataFrame:
    after, before = (
        df.select(*EXPORT_KEY, F.struct(*EXPORT_COLUMNS).alias(side))
        for df, side in ((after, "new"), (before, "old"))
    )
    new, old = F.col("new"), F.col("old")
    change_type = (
        F.when(old.isNull(), "gained").when(new.isNull(), "lost").otherwise("changed")
    )
    return (
        after.join(before, EXPORT_KEY, "full")
        .filter(~new.eqNullSafe(old))
        .select(
            *EXPORT_KEY,
            change_type.alias("change_type"),
            F.when(change_type == "changed", changed_column_names(new, old)).alias(
                "changed_columns"
            ),
            *(
                f"new.{name}"
                for name in ("pdx", "instype", "list_drug_provider", "price")
            ),
            old["price"].alias("old_price"),
        )
    )
