"""Dental and general procedures per visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.codes import any_flag, as_flag, is_yes
from visitledger.functions.lists import merge_sorted_distinct, collect_sorted_distinct
from visitledger.functions.text import first_filled
from visitledger.operators.joins import join_lookup
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.layout import (
    get_export_key,
    format_arrays_as_text,
    with_export_key,
)
from visitledger.plans.export.placement import PARTITION_BY_VISIT, PartitionStrategy
from visitledger.plans.lookups import PROVIDER_KEY, build_provider_lookup
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables, service_date

# Values of the ``source`` column, which identifies the procedure type.
DENTAL = "dental"
GENERAL = "eroper"

# Candidate code columns for general procedures, in priority order: ICD-9-CM before ICD-10-TM.
GENERAL_CODE_SOURCES = ["catalogue_icd9", "keyed_icd9", "catalogue_icd10", "area_icd10"]


def build_dental_lookup(tables: Tables) -> DataFrame:
    """Build the dental lookup. A non-null ICD-10-TM code takes precedence, even if empty."""
    return tables.lookup("dttm").select(
        "hospcode",
        F.col("code").alias("tmcode"),
        F.coalesce("icd10tm_operation_code", "icd9cm").alias("procedure_code"),
        as_flag(is_yes("treatment")).alias("check_dent_treatment"),
    )


def with_candidate_codes(operations: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``GENERAL_CODE_SOURCES`` columns to general procedures."""
    code_key = ["hospcode", "er_oper_code"]
    area_key = ["hospcode", "er_oper_code_area_id"]
    catalogue = tables.lookup("er_oper_code").toDF(
        *code_key, "catalogue_icd9", "catalogue_icd10"
    )
    areas = tables.lookup("er_oper_code_area").toDF(*area_key, "area_icd10")
    renamed = operations.withColumnRenamed("icd9", "keyed_icd9")
    return join_lookup(join_lookup(renamed, catalogue, code_key), areas, area_key)


def union_procedures(tables: Tables, period: Period) -> DataFrame:
    """Union both procedure types in a common schema, one row per source row and catalogue match."""
    treatments = tables.within("dtmain", period)
    dental = join_lookup(
        treatments, build_dental_lookup(tables), ["hospcode", "tmcode"], "inner"
    )
    general = with_candidate_codes(
        tables.within("doctor_operation", period), tables
    ).withColumns(
        {
            "vstdate": service_date("doctor_operation"),
            "procedure_code": first_filled(*GENERAL_CODE_SOURCES),
            "check_dent_treatment": F.lit(0),
        }
    )
    columns = [
        *VISIT_KEY,
        "vstdate",
        "doctor",
        "procedure_code",
        "check_dent_treatment",
    ]
    return dental.select(*columns, F.lit(DENTAL).alias("source")).unionByName(
        general.select(*columns, F.lit(GENERAL).alias("source"))
    )


def summarise_procedures(
    tables: Tables, period: Period, placement: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    """Aggregate coded procedures to one row per period and visit, with list columns as arrays."""
    # Duplicate catalogue rows cannot affect the summary, so deduplicate them to avoid join fan-out.
    procedures = with_export_key(
        union_procedures(tables.without_lookup_copies(), period), period
    )
    coded = placement.deal(procedures.filter(F.col("procedure_code").isNotNull()))
    codes = collect_sorted_distinct("procedure_code")
    return (
        placement.look_up(coded, build_provider_lookup(tables), PROVIDER_KEY)
        .groupBy(*placement.key(get_export_key(period)))
        .agg(
            F.size(codes).cast("long").alias("count_procedure_use"),
            codes.alias("list_procedure_code"),
            merge_sorted_distinct("provider_labels").alias("list_procedure_provider"),
            merge_sorted_distinct("profession_labels").alias(
                "list_procedure_provider_code_name"
            ),
            any_flag(F.col("source") == DENTAL).alias("check_procedure_dental"),
            F.max("check_dent_treatment").alias("check_dent_treatment"),
            F.min("vstdate").alias("procedure_date"),
        )
    )


def procedure_rows(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return dental and general procedures, each with its standard code.

    Dental treatments with no catalogue match are dropped. Rows without a code are retained.
    """
    return union_procedures(open_tables(spark, source), period)


def procedure_summary(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's procedure codes, providers and dental flags."""
    summary = summarise_procedures(open_tables(spark, source), period)
    return format_arrays_as_text(summary).drop("procedure_date")
