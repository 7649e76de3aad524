"""Confirmed diabetes cases, updated incrementally as diagnoses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitledger.functions.lists import collect_sorted_distinct
from visitledger.operators.joins import join_lookup
from visitledger.plans.facts import filter_diabetes_diagnoses
from visitledger.plans.lookups import PROVIDER_KEY, build_provider_lookup
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.versioned import VersionedTable, last_write_wins
from visitledger.sources.workspace import materialize, new_scratch_path
from visitledger.streaming.feeds import DEFAULT_BATCHES, replay, start_upsert_stream

_SCHEMA = (
    "hospcode string, hn string, first_date date, confirmed_date date, last_date date, "
    "contact_days long"
)


def open_diabetes_cases_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/cases", _SCHEMA, last_write_wins(PATIENT_KEY)
    )


def start_diabetes_cases(
    diagnoses: DataFrame,
    tables: Tables,
    output_dir: str,
    *,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts cases, using a startup snapshot of the physicians in ``tables``.

    The checkpointed state holds each patient's set of contact days, whether or not the case is
    confirmed. A late-arriving row with an earlier date therefore corrects the case.
    """
    physicians = materialize(
        build_provider_lookup(tables).filter("is_physician").select(PROVIDER_KEY),
        "physicians",
    )
    contact_dates = F.col("days")
    cases = (
        join_lookup(
            filter_diabetes_diagnoses(diagnoses), physicians, PROVIDER_KEY, "inner"
        )
        .groupBy(*PATIENT_KEY)
        .agg(collect_sorted_distinct("vstdate").alias("days"))
        .filter(F.size(contact_dates) > 1)
        .select(
            *PATIENT_KEY,
            contact_dates[0].alias("first_date"),
            contact_dates[1].alias("confirmed_date"),
            F.element_at(contact_dates, -1).alias("last_date"),
            F.size(contact_dates).cast("long").alias("contact_days"),
        )
    )
    table = open_diabetes_cases_table(diagnoses.sparkSession, output_dir)
    return start_upsert_stream(cases, table, output_dir, trigger_interval)


def stream_diabetes_cases(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream diagnoses to find patients with physician-diagnosed diabetes on at least two days."""
    tables = open_tables(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "diabetes-cases")
    columns = [*PATIENT_KEY, "vstdate", "icd10", "doctor"]
    diagnoses = replay(tables, "ovstdiag", columns, output_dir, batches)
    start_diabetes_cases(diagnoses, tables, output_dir).awaitTermination()
    return open_diabetes_cases_table(spark, output_dir).read()
