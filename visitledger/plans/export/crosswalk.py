"""Standardise procedure codes across the code systems that facilities use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import format_month
from visitledger.functions.text import empty_to_null, all_non_empty
from visitledger.operators.dedupe import min_row_per_key
from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.period import ALL_MONTHS
from visitledger.plans.export.procedures import union_procedures
from visitledger.sources.tables import SERVICE_MONTH_COLUMN, Source, Tables, open_tables
from visitledger.sources.workspace import new_scratch_path, write_table

# Catalogues that list both codes for a procedure, mapped to their ICD-10-TM column.
_CATALOGUE_CODE_COLUMNS = {"dttm": "icd10tm_operation_code", "er_oper_code": "icd10tm"}


def derive_crosswalk(tables: Tables) -> DataFrame:
    """Map each ICD-10-TM code to the ICD-9-CM code used by the most ``facilities``.

    Ties resolve to the lowest code.
    """
    code_pairs = union_by_name(
        tables.lookup(name).select(
            "hospcode",
            F.col(column).alias("procedure_code"),
            F.col("icd9cm").alias("target_code"),
        )
        for name, column in _CATALOGUE_CODE_COLUMNS.items()
    )
    facility_counts = (
        code_pairs.filter(all_non_empty("procedure_code", "target_code"))
        .groupBy("procedure_code", "target_code")
        .agg(F.count_distinct("hospcode").alias("facilities"))
    )
    return min_row_per_key(
        facility_counts, ["procedure_code"], [-F.col("facilities"), "target_code"]
    )


def procedure_code_crosswalk(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Recode all dated procedures to ICD-9-CM using a crosswalk derived from facility catalogues.

    Codes match exactly and are mapped once; unmapped codes are left unchanged. Writes the
    ``crosswalk`` table and a ``procedures`` table with both codes. Returns counts of procedures,
    recoded procedures, facilities and visits per month and standard code.
    """
    tables = open_tables(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "crosswalk")
    crosswalk = write_table(derive_crosswalk(tables), f"{output_dir}/crosswalk")

    coded = union_procedures(tables, ALL_MONTHS).filter(all_non_empty("procedure_code"))
    recoded = join_lookup(coded, crosswalk, ["procedure_code"]).select(
        *coded.columns,
        F.coalesce("target_code", "procedure_code").alias("standard_code"),
    )
    procedures = write_table(recoded, f"{output_dir}/procedures")

    # Each visit belongs to one facility, so distinct visit counts are additive across facilities.
    per_facility = procedures.groupBy(
        format_month("vstdate").alias(SERVICE_MONTH_COLUMN), "standard_code", "hospcode"
    ).agg(
        F.count("*").alias("procedures"),
        F.count_if(F.col("standard_code") != F.col("procedure_code")).alias("recoded"),
        F.count_distinct(empty_to_null("vn")).alias("visits"),
    )
    return per_facility.groupBy(SERVICE_MONTH_COLUMN, "standard_code").agg(
        F.sum("procedures").alias("procedures"),
        F.sum("recoded").alias("recoded"),
        F.count("*").alias("facilities"),
        F.sum("visits").alias("visits"),
    )
