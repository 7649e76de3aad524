"""Checks for missing, duplicate and unmatched keys and their impact on the export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.sources.schemas import (
    DETAIL_TABLES,
    FACILITY_TABLES,
    LOOKUP_COLUMNS,
    PATIENT_KEY,
    ROW_KEY,
    VISIT_KEY,
)
from visitledger.sources.tables import Source, Tables, open_tables

# For each table, maps its local code columns to the lookup tables they reference.
LOOKUP_FOREIGN_KEYS = {
    "ovst": {"pttype": "pttype"},
    "ovstdiag": {"doctor": "doctor"},
    "opitemrece": {"staff": "opduser"},
    "dtmain": {"doctor": "doctor", "tmcode": "dttm"},
    "doctor_operation": {
        "doctor": "doctor",
        "er_oper_code": "er_oper_code",
        "er_oper_code_area_id": "er_oper_code_area",
    },
}


def facility_code_check(spark: SparkSession, source: Source) -> DataFrame:
    """Whether each facility has configured exactly one code, and the right one.

    A facility that exports by itself stamps this code on every row, so ``visits`` tells how many
    visits would be filed under none or under another facility's.
    """
    tables = open_tables(spark, source)
    is_config = F.col("source_table") == "opdconfig"
    unique_code = F.when(
        F.count_if(is_config) == 1, F.max(F.when(is_config, F.col("hospitalcode")))
    )
    facility_configs = (
        tables["lookups"]
        .groupBy("hospcode")
        .agg(
            F.count_if(is_config).alias("config_rows"),
            unique_code.alias("hospitalcode"),
        )
    )
    visit_counts = (
        tables["ovst"].groupBy("hospcode").agg(F.count_distinct("vn").alias("visits"))
    )
    status = (
        F.when(F.col("config_rows") > 1, "ambiguous")
        .when(F.col("hospitalcode").isNull(), "missing")
        .when(F.col("hospitalcode") != F.col("hospcode"), "different")
        .otherwise("ok")
    )
    return (
        facility_configs.join(visit_counts, "hospcode", "full")
        .fillna(0, ["config_rows", "visits"])
        .select(
            "hospcode", "config_rows", "hospitalcode", status.alias("verdict"), "visits"
        )
    )


def dropped_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the visits that the export silently drops, with a flag for each reason."""
    tables = open_tables(spark, source)
    visit_checks = {"no_seq": "ovst_seq", "no_screen": "opdscreen"}
    patient_checks = {"no_patient": "patient", "no_person": "person"}
    reasons = ["no_date", *visit_checks, *patient_checks]
    return (
        tables["ovst"]
        .select(*VISIT_KEY, "hn", "vstdate", F.col("vstdate").isNull().alias("no_date"))
        .transform(
            join_lookup, _flag_missing_keys(tables, VISIT_KEY, visit_checks), VISIT_KEY
        )
        .transform(
            join_lookup,
            _flag_missing_keys(tables, PATIENT_KEY, patient_checks),
            PATIENT_KEY,
        )
        .fillna(True, reasons)
        .filter(F.greatest(*reasons))
        .select(*VISIT_KEY, "hn", "vstdate", *reasons)
        .distinct()
    )


def repeated_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report unique key violations, which fan out visits and inflate exported amounts.

    ``n_variants`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    tables = open_tables(spark, source)

    def count_variants(table_name: str) -> DataFrame:
        df = tables[table_name].drop("loaded_at")
        if table_name == "lookups":
            source_name = F.col("source_table")
            key = _lookup_key()
        else:
            source_name = F.lit(table_name)
            key = F.col(ROW_KEY[table_name])
        variant_counts = df.filter(key.isNotNull()).groupBy(*df.columns).count()
        return variant_counts.select(
            source_name.alias("source_name"),
            "hospcode",
            key.alias("key_value"),
            "count",
        )

    return (
        union_by_name(
            count_variants(name)
            for name in FACILITY_TABLES
            if name not in DETAIL_TABLES
        )
        .groupBy("source_name", "hospcode", "key_value")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col("n_rows") > 1)
    )


def unmatched_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Report local codes that are in use but missing from the facility's lookup tables.

    These codes cause blank labels or dropped rows. ``fixable`` flags codes that differ from a
    lookup key only in case or in leading or trailing spaces.
    """
    tables = open_tables(spark, source)

    def count_code_usage(table_name: str) -> DataFrame:
        references = (
            F.struct(
                F.lit(f"{table_name}.{column}").alias("link"),
                F.lit(lookup_name).alias("source_table"),
                F.col(column).cast("string").alias("code_value"),
            )
            for column, lookup_name in LOOKUP_FOREIGN_KEYS[table_name].items()
        )
        counts = (
            tables[table_name]
            .groupBy("hospcode", *LOOKUP_FOREIGN_KEYS[table_name])
            .count()
        )
        return counts.select("hospcode", "count", F.inline(F.array(*references)))

    join_keys = ["hospcode", "source_table", "tidied"]
    used_codes = (
        union_by_name(map(count_code_usage, LOOKUP_FOREIGN_KEYS))
        .filter(F.col("code_value").isNotNull())
        .groupBy("link", "hospcode", "source_table", "code_value")
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("tidied", F.upper(F.trim("code_value")))
    )
    lookup_codes = (
        tables["lookups"]
        .withColumn("tidied", F.upper(F.trim(_lookup_key())))
        .groupBy(*join_keys)
        .agg(F.collect_set(_lookup_key()).alias("spellings"))
    )
    is_fixable = F.col("spellings").isNotNull()
    return (
        join_lookup(used_codes, lookup_codes, join_keys)
        .filter(~(is_fixable & F.array_contains("spellings", F.col("code_value"))))
        .select("link", "hospcode", "code_value", "n_rows", is_fixable.alias("fixable"))
    )


def _lookup_key() -> Column:
    """Return the key of a ``lookups`` row as a string, or null for the configuration row."""
    return F.coalesce(
        *(
            F.when(F.col("source_table") == name, F.col(columns[0]).cast("string"))
            for name, columns in LOOKUP_COLUMNS.items()
            if name != "opdconfig"
        )
    )


def _flag_missing_keys(
    tables: Tables, keys: list[str], table_by_flag: dict[str, str]
) -> DataFrame:
    """Return each key found in any of the tables, with a per-table flag that is true if missing."""
    present_keys = union_by_name(
        tables[name]
        .select("hospcode", ROW_KEY[name], F.lit(name))
        .toDF(*keys, "found_in")
        for name in table_by_flag.values()
    )
    missing_flags = (
        F.bool_and(F.col("found_in") != name).alias(flag)
        for flag, name in table_by_flag.items()
    )
    return present_keys.groupBy(*keys).agg(*missing_flags)
