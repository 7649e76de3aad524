"""Resolve patient identities across facilities by citizen ID."""

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.lists import (
    to_comma_separated,
    merge_sorted_distinct,
    collect_sorted_distinct,
)
from visitledger.functions.privacy import pseudonymize
from visitledger.operators.components import connected_components
from visitledger.operators.joins import join_lookup, join_skewed
from visitledger.plans.facts import FACILITY_MONTH_KEY, get_patient_citizen_ids
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.workspace import materialize, new_scratch_path, write_table


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign one identity to all patient records transitively linked by shared citizen IDs.

    A cluster with multiple IDs suggests that an ID was entered for the wrong patient.

    Graph nodes are IDs rather than records. Only the rare records with multiple IDs add edges, so
    the iterative step stays small, and an ID shared by thousands of records is a single node.
    """
    ids = _pseudonymise_ids(get_patient_citizen_ids(open_tables(spark, source)))
    records = materialize(
        ids.groupBy(*PATIENT_KEY).agg(
            F.min("citizen_id").alias("node"), F.max("citizen_id").alias("last_id")
        ),
        "records",
    )
    multi_id_records = records.filter(F.col("node") < F.col("last_id"))
    edges = join_lookup(ids, multi_id_records, PATIENT_KEY, "inner").select(
        "node", "citizen_id"
    )
    components = connected_components(edges)

    identified = join_lookup(
        records.filter(F.col("node").isNotNull()), components, ["node"]
    ).select(*PATIENT_KEY, F.coalesce("component", "node").alias("component"))
    clusters = (
        identified.groupBy("component", "hospcode")
        .agg(F.min("hn").alias("hn"), F.count("*").alias("records"))
        .groupBy("component")
        .agg(
            F.min("hospcode").alias("master_hospcode"),
            F.min_by("hn", "hospcode").alias("master_hn"),
            F.sum("records").alias("n_records"),
            F.count("*").alias("n_facilities"),
        )
        .join(
            components.groupBy("component").agg(F.count("*").alias("n_ids")),
            "component",
            "left",
        )
        .fillna(1, ["n_ids"])
    )
    unidentified = records.filter(F.col("node").isNull()).select(
        *PATIENT_KEY,
        F.col("hospcode").alias("master_hospcode"),
        F.col("hn").alias("master_hn"),
        F.lit(1).alias("n_records"),
        F.lit(1).alias("n_facilities"),
        F.lit(0).alias("n_ids"),
    )
    clustered = join_skewed(identified, clusters, ["component"], "inner").drop(
        "component"
    )
    return clustered.unionByName(unidentified).withColumnRenamed("hn", "patient_hn")


def same_day_double_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients with same-day visits at multiple facilities, a sign of duplicate claims.

    Facilities are aggregated per ID and date to avoid a pairwise self-join of patients.
    """
    tables = open_tables(spark, source)
    ids = _pseudonymise_ids(_get_valid_ids(tables))
    id_flags = ids.groupBy("citizen_id").agg(
        (F.min("hospcode") < F.max("hospcode")).alias("shared")
    )
    multi_facility_ids = join_skewed(
        ids, id_flags.filter("shared"), ["citizen_id"], "left_semi"
    )

    visit_days = tables["ovst"].select(*PATIENT_KEY, "vstdate").dropna().distinct()
    candidates = materialize(
        join_lookup(visit_days, multi_facility_ids, PATIENT_KEY, "inner"), "sightings"
    )
    id_date_key = ["citizen_id", "vstdate"]
    multi_facility_days = (
        candidates.groupBy(*id_date_key)
        .agg(collect_sorted_distinct("hospcode").alias("facilities"))
        .filter(F.size("facilities") > 1)
    )
    other_facilities = F.array_except(
        merge_sorted_distinct("facilities"), F.array("hospcode")
    )
    return (
        join_lookup(candidates, multi_facility_days, id_date_key, "inner")
        .groupBy(*PATIENT_KEY, "vstdate")
        .agg(
            F.size(other_facilities).cast("long").alias("other_facilities"),
            to_comma_separated(other_facilities).alias("other_hospcodes"),
        )
    )


def estimate_people_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into distinct counts by facility, month, facility-month and overall."""
    distinct_people = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube(*FACILITY_MONTH_KEY).agg(distinct_people.alias("people"))


def approx_people_served(
    spark: SparkSession,
    source: Source,
    *,
    precision: int = 14,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct people served per facility, per month and overall.

    All counts are derived from stored HyperLogLog sketches, one per facility and month. Sketches
    contain no citizen IDs. At the default precision, each takes 8 KB and has a standard error of
    0.8%. Rolled-up dimensions are null.
    """
    tables = open_tables(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "people")
    visit_months = tables["ovst"].select(
        *PATIENT_KEY, F.trunc("vstdate", "month").alias("month")
    )
    sketches = (
        join_lookup(
            visit_months.dropna().distinct(),
            _get_valid_ids(tables),
            PATIENT_KEY,
            "inner",
        )
        .groupBy("hospcode", "month")
        .agg(F.hll_sketch_agg("citizen_id", precision).alias("sketch"))
        .select("hospcode", format_month("month").alias("service_month"), "sketch")
    )
    return estimate_people_from_sketches(
        write_table(sketches, f"{output_dir}/sketches")
    )


def _pseudonymise_ids(ids: DataFrame) -> DataFrame:
    """Hash citizen IDs with an ephemeral key, because scratch tables persist after the run."""
    return ids.withColumn(
        "citizen_id", F.substring(pseudonymize("citizen_id", token_hex()), 1, 32)
    )


def _get_valid_ids(tables: Tables) -> DataFrame:
    return (
        get_patient_citizen_ids(tables)
        .filter(F.col("citizen_id").isNotNull())
        .distinct()
    )
