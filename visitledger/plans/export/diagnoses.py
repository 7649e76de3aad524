"""Diagnosis summaries and condition flags per visit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.codes import (
    DIABETES,
    PHYSICIAN_PREFIX,
    CodeRange,
    any_flag,
    as_flag,
    is_principal,
)
from visitledger.functions.lists import (
    to_comma_separated,
    merge_distinct_ordered_by,
    distinct_ordered_by,
)
from visitledger.functions.text import all_non_empty
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.layout import (
    get_export_key,
    format_arrays_as_text,
    get_visit_rows,
)
from visitledger.plans.export.placement import PARTITION_BY_VISIT, PartitionStrategy
from visitledger.plans.lookups import (
    PROVIDER_KEY,
    build_provider_lookup,
    with_physician_flag,
)
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables

DEFAULT_CONDITIONS = {
    "diabetes": DIABETES,
    "metabolic": CodeRange("E00", "E90"),
    "hypertension": CodeRange("I10", "I15"),
    "respiratory": CodeRange("J00", "J99"),
}

_INTERNAL_COLUMNS = ["has_pdx_code", "diagnosis_hn", "diagnosis_date"]


def summarise_diagnoses(
    tables: Tables, period: Period, placement: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    """Aggregate diagnoses to one row per period and visit, with list columns as arrays.

    All lists are derived from one ``collect_set`` per visit, which is much faster than one per list.
    """
    diagnosis = F.struct(
        "diagtype", "icd10", "doctor", "provider_labels", "profession_labels"
    )
    diagnoses = placement.deal(get_visit_rows(tables, "ovstdiag", period))
    group_key = placement.key(get_export_key(period))
    visits = (
        placement.look_up(diagnoses, build_provider_lookup(tables), PROVIDER_KEY)
        .groupBy(*group_key)
        .agg(
            F.collect_set(diagnosis).alias("all"),
            any_flag(DIABETES.holds("icd10") & F.col("is_physician")).alias(
                "doctor_dm"
            ),
            any_flag(is_principal("diagtype") & F.col("icd10").isNotNull()).alias(
                "has_pdx_code"
            ),
            F.min("hn").alias("diagnosis_hn"),
            F.min("vstdate").alias("diagnosis_date"),
        )
        .withColumn(
            "principal", F.filter("all", lambda row: is_principal(row["diagtype"]))
        )
    )
    codes = distinct_ordered_by("all", "icd10", by="diagtype")
    principal_providers = F.concat(
        to_comma_separated(
            merge_distinct_ordered_by("principal", "profession_labels", by="icd10")
        ),
        F.lit("-"),
        to_comma_separated(
            merge_distinct_ordered_by("principal", "provider_labels", by="icd10")
        ),
    )
    return visits.select(
        *group_key,
        F.size(codes).cast("long").alias("count_diag_use"),
        codes.alias("list_diag_code"),
        distinct_ordered_by("principal", "icd10", by="icd10").alias("pdx"),
        principal_providers.alias("list_diagnosis_provider"),
        distinct_ordered_by("all", "doctor", by="diagtype").alias("provider_id"),
        merge_distinct_ordered_by("all", "profession_labels", by="diagtype").alias(
            "providertype"
        ),
        merge_distinct_ordered_by("all", "provider_labels", by="diagtype").alias(
            "provider_fname"
        ),
        as_flag(F.size("principal") > 0).alias("check_has_pdx"),
        "doctor_dm",
        *_INTERNAL_COLUMNS,
    )


def diagnosis_summary(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's diagnoses, their providers and a physician-diagnosed diabetes flag.

    Lists are ordered by diagnosis type, so principal diagnoses come first. Each list is
    deduplicated independently, so positions do not align across lists.
    """
    summary = summarise_diagnoses(open_tables(spark, source), period)
    return format_arrays_as_text(summary).drop(*_INTERNAL_COLUMNS)


def condition_visit_flags(
    spark: SparkSession,
    source: Source,
    *,
    conditions: Mapping[str, CodeRange] = DEFAULT_CONDITIONS,
    provider_prefix: str = PHYSICIAN_PREFIX,
) -> DataFrame:
    """Flag visits by diagnosis code range, returning one row per visit and matched condition.

    Generalises the export's diabetes flag. Ranges may overlap. ``by_physician`` requires the
    matching code and the physician to be on the same diagnosis record.
    """
    tables = open_tables(spark, source)
    matches = F.array(
        *(
            F.when(code_range.holds("icd10"), name)
            for name, code_range in conditions.items()
        )
    )
    diagnoses = (
        tables["ovstdiag"]
        .filter(all_non_empty("vn"))
        .withColumn("condition_name", F.explode(matches))
        .filter(F.col("condition_name").isNotNull())
    )
    return (
        with_physician_flag(diagnoses, tables, provider_prefix)
        .groupBy(*VISIT_KEY, "condition_name")
        .agg(
            F.min(F.upper("icd10")).alias("first_code"),
            F.bool_or(is_principal("diagtype")).alias("is_principal"),
            F.bool_or("is_physician").alias("by_physician"),
        )
    )
