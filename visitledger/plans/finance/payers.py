"""Charge totals by payer: coverage scheme or facility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.money import LEDGER_TOTAL_TYPE, total
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import join_lookup
from visitledger.plans.facts import (
    get_latest_visit_records,
    get_dated_visits,
    sum_visit_charges,
)
from visitledger.plans.lookups import SCHEME_KEY, build_standard_coverage_lookup
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables


def coverage_charge_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Total visits, price and cost by facility, standard coverage code and month, with all subtotals.

    Rolled-up dimensions are null. Schemes without a standard code are reported as ``unknown``.
    """
    tables = open_tables(spark, source)
    dimensions = ["hospcode", "instype", "service_month"]
    measures = [total("price").alias("price"), total("cost").alias("cost")]
    # Pre-aggregate the visits, because the cube expands each input row eight times.
    base_totals = (
        join_lookup(
            _get_visits_with_charges(tables, "pttype"),
            build_standard_coverage_lookup(tables),
            SCHEME_KEY,
        )
        .fillna("unknown", ["instype"])
        .groupBy(*dimensions)
        .agg(F.count("*").alias("visits"), *measures)
    )
    return base_totals.cube(*dimensions).agg(F.sum("visits").alias("visits"), *measures)


def out_of_area_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly settlement per facility pair for treating each other's insured patients."""
    out_of_area_visits = _get_visits_with_charges(
        open_tables(spark, source), "hospsub"
    ).filter(all_non_empty("hospsub") & (F.col("hospsub") != F.col("hospcode")))
    treated_at_a = F.col("hospcode") < F.col("hospsub")
    return (
        out_of_area_visits.groupBy(
            "service_month",
            F.least("hospcode", "hospsub").alias("facility_a"),
            F.greatest("hospcode", "hospsub").alias("facility_b"),
        )
        .agg(
            F.count_if(treated_at_a).alias("visits_at_a"),
            total(F.when(treated_at_a, F.col("price"))).alias("price_at_a"),
            F.count_if(~treated_at_a).alias("visits_at_b"),
            total(F.when(~treated_at_a, F.col("price"))).alias("price_at_b"),
        )
        .withColumn(
            "net_due_to_a",
            (F.col("price_at_a") - F.col("price_at_b")).cast(LEDGER_TOTAL_TYPE),
        )
    )


def _get_visits_with_charges(tables: Tables, payer_column: str) -> DataFrame:
    """Return the latest record for each visit with its service month, payer column and charges."""
    visits = get_latest_visit_records(get_dated_visits(tables), payer_column)
    with_charges = visits.join(sum_visit_charges(tables), VISIT_KEY, "left")
    return with_charges.withColumn("service_month", format_month("vstdate"))
