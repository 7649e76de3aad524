"""Clinical coding quality checks and visit sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.codes import is_principal, is_valid_icd10_format
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import join_lookup
from visitledger.operators.ranking import top_n_per_key
from visitledger.plans.export.procedures import (
    DENTAL,
    GENERAL,
    GENERAL_CODE_SOURCES,
    with_candidate_codes,
)
from visitledger.plans.facts import FACILITY_MONTH_KEY, get_visit_months
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables


def diagnosis_coding_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits with diagnosis coding errors per facility and month.

    The errors are no diagnosis, no principal code, multiple principal codes and malformed codes.
    A visit can have more than one error; ``clean`` counts visits with none.
    """
    tables = open_tables(spark, source)
    principal_code = F.when(is_principal("diagtype"), F.col("icd10"))
    has_multiple_principals = ~F.equal_null(
        F.min(principal_code), F.max(principal_code)
    )
    visit_flags = (
        tables["ovstdiag"]
        .filter(all_non_empty("vn", "icd10"))
        .groupBy(*VISIT_KEY)
        .agg(
            (F.count(principal_code) == 0).alias("no_principal"),
            has_multiple_principals.alias("several_principals"),
            F.bool_or(~is_valid_icd10_format("icd10")).alias("malformed"),
        )
    )
    error_columns = ["no_principal", "several_principals", "malformed"]
    return (
        get_visit_months(tables)
        .join(visit_flags, VISIT_KEY, "left")
        .groupBy(*FACILITY_MONTH_KEY)
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("no_principal").isNull()).alias("no_diagnosis"),
            *(F.count_if(column).alias(column) for column in error_columns),
            F.count_if(~F.greatest(*error_columns)).alias("clean"),
        )
    )


def procedure_code_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Count each facility's procedures by code source, including those with no code.

    The export falls back through several columns for a code, so this shows which catalogue is
    incomplete. ``none`` and ``uncatalogued`` rows are not exported; ``empty`` rows are exported
    without a code. As in the export, a row counts once for each catalogue entry that it matches.
    """
    tables = open_tables(spark, source)
    dental_catalogue = tables.lookup("dttm").withColumn("tmcode", F.col("code"))
    dental_source = (
        F.when(F.col("code").isNull(), "uncatalogued")
        .when(F.coalesce("icd10tm_operation_code", "icd9cm") == "", "empty")
        .when(F.col("icd10tm_operation_code").isNotNull(), "catalogue_icd10")
        .when(F.col("icd9cm").isNotNull(), "catalogue_icd9")
    )
    general_source = F.coalesce(
        *(F.when(all_non_empty(name), name) for name in GENERAL_CODE_SOURCES)
    )

    # Aggregate before joining so that duplicate catalogue keys fan out counts instead of raw rows.
    dental_key = ["hospcode", "tmcode"]
    general_key = ["hospcode", "icd9", "er_oper_code", "er_oper_code_area_id"]
    dental = join_lookup(
        tables["dtmain"].groupBy(dental_key).count(), dental_catalogue, dental_key
    )
    general = with_candidate_codes(
        tables["doctor_operation"].groupBy(general_key).count(), tables
    )
    group_keys = ["hospcode", "source", "code_source"]
    return (
        dental.select("hospcode", F.lit(DENTAL), dental_source, "count")
        .union(general.select("hospcode", F.lit(GENERAL), general_source, "count"))
        .toDF(*group_keys, "count")
        .fillna("none", ["code_source"])
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("n_rows"))
    )


def audit_visit_sample(
    spark: SparkSession, source: Source, *, size: int = 10, seed: int = 1
) -> DataFrame:
    """Draw a reproducible visit sample, stratified by facility and month, for manual chart review.

    Visits are ranked by a hash of the seed and visit key, so the sample does not depend on row
    order, duplicates or other facilities. ``weight`` extrapolates findings to all visits.
    """
    visits = get_visit_months(open_tables(spark, source))
    visit_hash = F.xxhash64(F.lit(seed).cast("long"), *VISIT_KEY)
    sample = top_n_per_key(
        visits, FACILITY_MONTH_KEY, [visit_hash, "vn"], size, "draw_no"
    )
    stratum_sizes = visits.groupBy(*FACILITY_MONTH_KEY).agg(
        F.count("*").alias("stratum_visits")
    )
    weight = F.col("stratum_visits") / F.least("stratum_visits", F.lit(size))
    return sample.join(stratum_sizes, FACILITY_MONTH_KEY).select(
        *FACILITY_MONTH_KEY, "draw_no", "vn", "stratum_visits", weight.alias("weight")
    )
