"""Checks for PII leaks and re-identification risk in the masked export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.money import zero_if_null
from visitledger.functions.privacy import (
    citizen_id,
    contains_id_like_number,
    strip_separators,
)
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.visits import eligible_visits, build_masked_columns
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source

# Exported fields that staff enter as free text, and fields a third party could link to a person.
FREE_TEXT_FIELDS = ["hn", "insid", "chiefcomp"]
QUASI_IDENTIFIERS = ["hospcode", "vstdate", "patient_pname", "sex", "nation"]


def citizen_id_leaks(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find exported fields that still contain a citizen ID after masking.

    ``own_id`` is the patient's own ID, ignoring spaces and dashes; ``id_like`` is any other number
    of the same length. The result includes the field name but never its value.
    """
    fields = (
        eligible_visits(spark, source, period=period)
        .withColumn("own_id", citizen_id("cid"))
        .withColumns(build_masked_columns())
        .unpivot([*VISIT_KEY, "own_id"], FREE_TEXT_FIELDS, "field_name", "text")
    )
    text = strip_separators("text")
    finding = F.when(text.contains(F.col("own_id")), "own_id").when(
        contains_id_like_number(text), "id_like"
    )
    return fields.select(*VISIT_KEY, "field_name", finding.alias("finding")).dropna(
        subset="finding"
    )


def reidentification_risk(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each facility's exported visits whose date and demographics match only a few people.

    Visits with the same quasi-identifiers form an equivalence class, as in k-anonymity.
    ``mean_risk`` is the mean probability of identifying the right person by a random guess within
    a visit's class.
    """
    people, visits = F.col("people"), F.col("visits")
    equivalence_classes = (
        eligible_visits(spark, source, period=period)
        .withColumns(build_masked_columns())
        .groupBy(*QUASI_IDENTIFIERS)
        # Wrap pid in a struct so that null counts as one distinct person.
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct(F.struct("pid")).alias("people"),
        )
    )
    return equivalence_classes.groupBy("hospcode").agg(
        F.sum(visits).alias("visits"),
        F.count("*").alias("n_groups"),
        zero_if_null(F.sum(F.when(people == 1, visits))).alias("singled_out"),
        zero_if_null(F.sum(F.when(people < 5, visits))).alias("below_five"),
        (F.sum(visits / people) / F.sum(visits)).alias("mean_risk"),
    )
