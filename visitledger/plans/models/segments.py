"""Segment patients by healthcare utilisation."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.money import LEDGER_TOTAL_TYPE
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import left_join_summaries
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.workspace import materialize

FEATURE_COLUMNS = ["visit_days", "n_diagnoses", "n_items", "spend"]


def build_utilisation_features(tables: Tables) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each patient with a visit. Spend is floored at 0."""

    def group_by_patient(table_name: str) -> GroupedData:
        return tables[table_name].filter(all_non_empty("hn")).groupBy(*PATIENT_KEY)

    return (
        left_join_summaries(
            group_by_patient("ovst").agg(
                F.count_distinct("vstdate").alias("visit_days")
            ),
            PATIENT_KEY,
            group_by_patient("ovstdiag").agg(
                F.count_distinct("icd10").alias("n_diagnoses")
            ),
            group_by_patient("opitemrece").agg(
                F.count_distinct("icode").alias("n_items"),
                F.sum("sum_price").alias("spend"),
            ),
        )
        .fillna(0, ["n_diagnoses", "n_items"])
        .withColumn("spend", F.greatest("spend", F.lit(0)).cast(LEDGER_TOTAL_TYPE))
    )


def patient_segments(
    spark: SparkSession, source: Source, *, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster patients into segments, numbered from lowest to highest utilisation.

    Uses k-means on log-transformed, standardised features.
    """
    patients = materialize(
        build_utilisation_features(open_tables(spark, source)), "care-use"
    )
    log_cols = [F.log1p(F.col(name).cast("double")) for name in FEATURE_COLUMNS]
    stats = patients.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(sd for _, sd in stats):
        return patients.withColumn("segment", F.lit(1))

    scaled = [
        (col - mean) / sd if sd else F.lit(0.0)
        for col, (mean, sd) in zip(log_cols, stats)
    ]
    features_df = patients.withColumn("features", array_to_vector(F.array(*scaled)))

    model = KMeans(k=segments, seed=seed, tol=1e-2).fit(features_df)
    cluster_utilisation = np.sum(model.clusterCenters(), axis=1)
    cluster_ranks = F.lit((cluster_utilisation.argsort().argsort() + 1).tolist())
    segment = cluster_ranks[F.col("prediction")].alias("segment")
    return model.transform(features_df).select(*patients.columns, segment)
