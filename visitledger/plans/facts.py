"""Base views of the source tables, shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.functions.codes import DIABETES, category, is_principal
from visitledger.functions.dates import epoch_micros, format_month
from visitledger.functions.lists import collect_sorted_distinct
from visitledger.functions.privacy import citizen_id
from visitledger.functions.text import all_non_empty
from visitledger.operators.dedupe import min_row_per_key
from visitledger.operators.joins import join_lookup
from visitledger.sources.schemas import ITEM_KEY, PATIENT_KEY, VISIT_KEY
from visitledger.sources.tables import Tables

FACILITY_MONTH_KEY = ["hospcode", "service_month"]


def get_dated_visits(tables: Tables) -> DataFrame:
    """Return visit rows that have a visit number and a date. A resubmitted visit has multiple rows."""
    return tables["ovst"].filter(all_non_empty("vn") & F.col("vstdate").isNotNull())


def get_visit_months(tables: Tables) -> DataFrame:
    """Return one row per visit with the ``service_month`` of its earliest date."""
    month = format_month(F.min("vstdate")).alias("service_month")
    return get_dated_visits(tables).groupBy(*VISIT_KEY).agg(month)


def count_daily_visits(tables: Tables) -> DataFrame:
    """Count distinct ``visits`` per facility and ``service_date``, omitting days without visits."""
    by_day = get_dated_visits(tables).groupBy(
        "hospcode", F.col("vstdate").alias("service_date")
    )
    return by_day.agg(F.count_distinct("vn").alias("visits"))


def get_latest_visit_records(visits: DataFrame, column: str) -> DataFrame:
    """Return each visit's date and ``column`` from its most recently loaded row.

    Ties are broken by the earliest date, then by the smallest value of ``column``, nulls last.
    """
    df = visits.select(
        *VISIT_KEY, "vstdate", column, (-epoch_micros("loaded_at")).alias("age")
    )
    return min_row_per_key(
        df, VISIT_KEY, ["age", "vstdate", F.col(column).isNull()]
    ).drop("age")


def sum_visit_charges(tables: Tables) -> DataFrame:
    """Sum each visit's exact ``price`` and ``cost`` over all dates. Null if no line has a value."""
    return (
        tables["opitemrece"]
        .filter(all_non_empty("vn"))
        .groupBy(*VISIT_KEY)
        .agg(
            F.sum("sum_price").alias("price"),
            F.sum(F.col("qty") * F.col("cost")).alias("cost"),
        )
    )


def get_categorised_diagnoses(tables: Tables) -> DataFrame:
    """Return the diagnosis rows that have a code, adding its three-character ``category``."""
    return (
        tables["ovstdiag"]
        .withColumn("category", category("icd10"))
        .filter(all_non_empty("category"))
    )


def get_principal_diagnoses(tables: Tables) -> DataFrame:
    """Return the categorised principal diagnoses that have a visit number."""
    return get_categorised_diagnoses(tables).filter(
        all_non_empty("vn") & is_principal("diagtype")
    )


def filter_diabetes_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Filter to diabetes diagnoses that have a date and a patient number."""
    return diagnoses.filter(
        all_non_empty("hn") & F.col("vstdate").isNotNull() & DIABETES.holds("icd10")
    )


def get_patient_citizen_ids(tables: Tables) -> DataFrame:
    """Return each person row's patient key and numeric ``citizen_id`` (null if invalid)."""
    persons = (
        tables["person"]
        .withColumnRenamed("patient_hn", "hn")
        .filter(all_non_empty("hn"))
    )
    return persons.select(
        *PATIENT_KEY, citizen_id("cid").cast("long").alias("citizen_id")
    )


def get_drug_lines(tables: Tables) -> DataFrame:
    """Return the charge lines for items in the drug catalogue, without fan-out from duplicate entries.

    Unlike item codes, ``drug_name`` is comparable across facilities. It is null for unnamed drugs.
    """
    normalised_name = F.nullif(F.trim(F.lower("name")), F.lit(""))
    drugs = (
        tables["drugitems"]
        .groupBy(*ITEM_KEY)
        .agg(F.min(normalised_name).alias("drug_name"))
    )
    return join_lookup(tables["opitemrece"], drugs, ITEM_KEY, "inner")


def get_prescriptions(tables: Tables) -> DataFrame:
    """Return the sorted distinct drug names (``drugs``) for each visit that dispensed a named drug."""
    dispensed = get_drug_lines(tables).filter(
        all_non_empty("vn", "drug_name") & (F.col("qty") > 0)
    )
    return dispensed.groupBy(*VISIT_KEY).agg(
        collect_sorted_distinct("drug_name").alias("drugs")
    )
