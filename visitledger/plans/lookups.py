"""Facility lookup tables, aggregated to one row per join key.

The source lookups do not enforce unique keys, so joining them directly would fan out the largest
tables. Duplicate keys are collapsed into arrays of their values, plus a match count for sums that
must include every match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.functions.codes import PHYSICIAN_PREFIX
from visitledger.functions.lists import merge_sorted_distinct, collect_sorted_distinct
from visitledger.functions.text import label
from visitledger.operators.dedupe import min_row_per_key
from visitledger.operators.joins import join_lookup
from visitledger.sources.schemas import ITEM_KEY
from visitledger.sources.tables import Tables

PROVIDER_KEY = ["hospcode", "doctor"]
LOGIN_KEY = ["hospcode", "staff"]
SCHEME_KEY = ["hospcode", "pttype"]
STANDARD_SCHEME_KEY = ["hospcode", "nhso_code"]
PROFESSION_KEY = ["hospcode", "provider_type_code"]


def build_provider_lookup(
    tables: Tables, physician_prefix: str = PHYSICIAN_PREFIX
) -> DataFrame:
    """Return the provider labels, profession labels and physician flag for each provider code.

    Professions missing from the facility's profession lookup are ignored.
    """
    professions = (
        tables.lookup("provider_type")
        .groupBy(*PROFESSION_KEY)
        .agg(
            F.count("*").alias("listed"),
            collect_sorted_distinct(
                label("provider_type_code", "provider_type_name")
            ).alias("labels"),
        )
    )
    doctors = tables.lookup("doctor").withColumnRenamed("code", "doctor")
    has_physician_prefix = F.col("provider_type_code").startswith(physician_prefix)
    return (
        join_lookup(doctors, professions, PROFESSION_KEY)
        .groupBy(*PROVIDER_KEY)
        .agg(
            collect_sorted_distinct(label("doctor", "fname")).alias("provider_labels"),
            merge_sorted_distinct("labels").alias("profession_labels"),
            F.bool_or(F.col("listed").isNotNull() & has_physician_prefix).alias(
                "is_physician"
            ),
            F.sum(F.coalesce("listed", F.lit(1))).alias("provider_matches"),
        )
    )


def build_login_lookup(tables: Tables) -> DataFrame:
    """Map each login to its provider codes and their labels."""
    users = tables.lookup("opduser").toDF("hospcode", "staff", "doctor")
    return (
        join_lookup(users, build_provider_lookup(tables), PROVIDER_KEY)
        .groupBy(*LOGIN_KEY)
        .agg(
            collect_sorted_distinct("doctor").alias("login_doctors"),
            merge_sorted_distinct("provider_labels").alias("provider_labels"),
            merge_sorted_distinct("profession_labels").alias("profession_labels"),
            F.sum(F.coalesce("provider_matches", F.lit(1))).alias("login_matches"),
        )
    )


def build_drug_lookup(tables: Tables) -> DataFrame:
    """Return each drug code's lowercase names, with unit cost and price summed over its entries."""
    return (
        tables["drugitems"]
        .groupBy(*ITEM_KEY)
        .agg(
            collect_sorted_distinct(F.lower("name")).alias("drug_names"),
            F.sum("unitcost").alias("summed_unitcost"),
            F.sum("unitprice").alias("summed_unitprice"),
            F.count("*").alias("drug_matches"),
        )
    )


def build_coverage_scheme_lookup(tables: Tables) -> DataFrame:
    """Map each local scheme to its name and standard code, keeping the minimum pair among duplicates."""
    codes = min_row_per_key(_get_standard_codes(tables), STANDARD_SCHEME_KEY)
    schemes = join_lookup(tables.lookup("pttype"), codes, STANDARD_SCHEME_KEY)
    named_schemes = schemes.select(
        *SCHEME_KEY, F.col("name").alias("scheme_name"), "instype"
    )
    return min_row_per_key(named_schemes, SCHEME_KEY)


def build_standard_coverage_lookup(tables: Tables) -> DataFrame:
    """Map each local scheme to the minimum standard code across all of its rows."""
    min_instype = F.min("instype").alias("instype")
    codes = _get_standard_codes(tables).groupBy(*STANDARD_SCHEME_KEY).agg(min_instype)
    return (
        join_lookup(tables.lookup("pttype"), codes, STANDARD_SCHEME_KEY)
        .groupBy(*SCHEME_KEY)
        .agg(min_instype)
    )


def with_physician_flag(
    df: DataFrame, tables: Tables, physician_prefix: str = PHYSICIAN_PREFIX
) -> DataFrame:
    """Add ``is_physician`` for each row's ``doctor``, defaulting to false for unknown providers."""
    flags = build_provider_lookup(tables, physician_prefix).select(
        *PROVIDER_KEY, "is_physician"
    )
    return join_lookup(df, flags, PROVIDER_KEY).fillna(False, ["is_physician"])


def _get_standard_codes(tables: Tables) -> DataFrame:
    return tables.lookup("provis_instype").toDF(*STANDARD_SCHEME_KEY, "instype")
