"""Charge totals and drug lists per visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.lists import merge_sorted_distinct, collect_sorted_distinct
from visitledger.functions.money import cut_to_cents
from visitledger.operators.joins import join_lookup
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.layout import (
    get_export_key,
    format_arrays_as_text,
    get_visit_rows,
)
from visitledger.plans.export.placement import PARTITION_BY_VISIT, PartitionStrategy
from visitledger.plans.lookups import LOGIN_KEY, build_drug_lookup, build_login_lookup
from visitledger.sources.schemas import ITEM_KEY, VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables


def join_drug_and_login_lookups(
    lines: DataFrame, tables: Tables, placement: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    """Join charge lines to the drug and login lookups and add the fan-out factor, ``copies``.

    The export counts a line once for every combination of lookup rows that it matches. The factor
    is 1 for unique lookup keys; ``charge_reconciliation`` reports the excess from duplicate keys.
    """
    with_drugs = placement.look_up(lines, build_drug_lookup(tables), ITEM_KEY)
    enriched = placement.look_up(with_drugs, build_login_lookup(tables), LOGIN_KEY)
    login_copies = F.coalesce("login_matches", F.lit(1))
    return enriched.withColumns(
        {
            "is_drug": F.col("drug_matches").isNotNull(),
            "login_copies": login_copies,
            "copies": login_copies * F.coalesce("drug_matches", F.lit(1)),
        }
    )


def summarise_charges(
    tables: Tables, period: Period, placement: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    """Aggregate totals and drug lists per period and visit in one pass over the charge lines."""
    return _aggregate_per_visit(
        tables,
        period,
        *_total_aggregates(),
        *_drug_list_aggregates(),
        placement=placement
    )


def charge_totals(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's total cost and price, drug totals at catalogue values, and item counts.

    Sums are exact and are truncated to two decimal places only after aggregation.
    """
    return _aggregate_per_visit(
        open_tables(spark, source), period, *_total_aggregates()
    )


def drug_lists(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List each visit's named drugs with quantity and price, and who prescribed and entered them.

    Provider labels come from the login that entered the line, not from the prescriber.
    """
    summary = _aggregate_per_visit(
        open_tables(spark, source), period, *_drug_list_aggregates()
    )
    return format_arrays_as_text(summary)


def drug_list_json(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's drugs as a JSON array, which parses safely even if names contain commas.

    Prices are serialised as strings so that consumers do not parse them as floats.
    """
    tables = open_tables(spark, source)
    lines = tables.within("opitemrece", period).dropna(
        subset=["vn", "qty", "sum_price"]
    )
    visits = (
        join_lookup(lines, build_drug_lookup(tables), ITEM_KEY, "inner")
        .withColumn("name", F.explode("drug_names"))
        .groupBy(*VISIT_KEY)
        .agg(
            collect_sorted_distinct(F.struct("name", "qty", "sum_price")).alias(
                "entries"
            )
        )
    )
    json_entries = F.col("entries").cast(
        "array<struct<name:string,qty:int,sum_price:string>>"
    )
    return visits.select(
        *VISIT_KEY,
        F.to_json(json_entries).alias("drugs"),
        F.size("entries").alias("n_entries")
    )


def _aggregate_per_visit(
    tables: Tables,
    period: Period,
    *aggregates: Column,
    placement: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    lines = placement.deal(get_visit_rows(tables, "opitemrece", period))
    enriched = join_drug_and_login_lookups(lines, tables, placement)
    return enriched.groupBy(*placement.key(get_export_key(period))).agg(*aggregates)


def _total_aggregates() -> list[Column]:
    is_drug = F.col("is_drug")
    qty = F.col("qty")
    copies = F.col("copies")

    def sum_drug_value(unit_value_column: str) -> Column:
        value = F.when(
            is_drug, F.col(unit_value_column) * (qty * F.col("login_copies"))
        ).otherwise(0)
        return cut_to_cents(F.sum(value))

    # collect_set gives distinct counts in one shuffle; two count_distinct calls would triple the rows.
    return [
        cut_to_cents(F.sum(F.col("cost") * (qty * copies))).alias("cost"),
        cut_to_cents(F.sum(F.col("sum_price") * copies)).alias("price"),
        sum_drug_value("summed_unitprice").alias("pay_price"),
        sum_drug_value("summed_unitcost").alias("actualpay"),
        F.size(F.collect_set("icode")).cast("long").alias("count_all"),
        F.size(F.collect_set(F.when(is_drug, F.col("icode"))))
        .cast("long")
        .alias("count_drug_use"),
        F.min("hn").alias("line_hn"),
        F.min("vstdate").alias("line_date"),
    ]


def _drug_list_aggregates() -> list[Column]:
    def collect_for_named_drugs(values: Column) -> Column:
        return merge_sorted_distinct(F.when(F.size("drug_names") > 0, values))

    amount_suffix = F.concat(F.lit("|qty="), "qty", F.lit("|sum_price="), "sum_price")
    entries = F.when(
        amount_suffix.isNotNull(),
        F.transform("drug_names", lambda name: F.concat(name, amount_suffix)),
    )
    prescribers = F.nvl2("doctor", F.array("doctor"), "login_doctors")
    return [
        collect_for_named_drugs(entries).alias("list_drug_name"),
        collect_for_named_drugs(prescribers).alias("list_drug_doctor_code"),
        collect_for_named_drugs(F.col("provider_labels")).alias("list_drug_provider"),
        collect_for_named_drugs(F.col("profession_labels")).alias(
            "list_drug_provider_code_name"
        ),
    ]
