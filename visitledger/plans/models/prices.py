"""Predict the expected price of a visit."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.codes import category, is_principal
from visitledger.functions.lists import collect_sorted_distinct
from visitledger.functions.money import total
from visitledger.functions.text import ColumnOrName, all_non_empty
from visitledger.operators.joins import union_by_name
from visitledger.plans.models.training import (
    DEFAULT_SPLIT_DATE,
    fit_and_reload,
    split_by_date,
)
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.workspace import materialize, new_scratch_path

_NUM_FEATURES = 2**16


def build_visit_features(tables: Tables) -> DataFrame:
    """Return each visit's distinct diagnosis and procedure ``terms``. Charges are not used."""

    def build_term(prefix: str, *parts: ColumnOrName) -> Column:
        return F.concat_ws(":", F.lit(prefix), *parts)

    # Procedure codes are facility-specific, so their terms include the facility code.
    terms_by_table = {
        "ovstdiag": [
            build_term("diagnosis", category("icd10")),
            F.when(is_principal("diagtype"), build_term("principal")).otherwise(
                build_term("secondary")
            ),
        ],
        "dtmain": [build_term("dental"), build_term("dental", "hospcode", "tmcode")],
        "doctor_operation": [
            build_term("procedure"),
            build_term("procedure", "hospcode", "er_oper_code"),
        ],
    }
    visit_terms = union_by_name(
        tables[name]
        .filter(all_non_empty("vn"))
        .select(*VISIT_KEY, F.explode(F.array(*terms)).alias("term"))
        for name, terms in terms_by_table.items()
    )
    return visit_terms.groupBy(*VISIT_KEY).agg(
        collect_sorted_distinct("term").alias("terms")
    )


def visit_price_model(
    spark: SparkSession,
    source: Source,
    *,
    split: date = DEFAULT_SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the price of each visit on or after ``split`` so that auditors can rank by residual.

    The model is a linear regression on the visit's diagnoses and procedures. It is fitted to actual
    prices with Huber loss for robustness to data entry errors.
    """
    tables = open_tables(spark, source)
    priced_visits = (
        tables["opitemrece"]
        .filter(
            all_non_empty("vn")
            & F.col("vstdate").isNotNull()
            & F.col("sum_price").isNotNull()
        )
        .groupBy(*VISIT_KEY)
        .agg(total("sum_price").alias("price"), F.min("vstdate").alias("vstdate"))
        .join(build_visit_features(tables), VISIT_KEY, "left")
        .withColumn("terms", F.coalesce("terms", F.array()))
    )
    train_df, test_df = split_by_date(materialize(priced_visits, "visit-terms"), split)
    label = F.col("price").cast("double")
    has_variance, mean_price = train_df.agg(
        F.min("terms") != F.max("terms"), F.avg(label)
    ).first()
    if not has_variance:
        return test_df.select(
            *VISIT_KEY, "price", F.lit(mean_price or 0.0).alias("predicted")
        )

    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="hashed", numFeatures=_NUM_FEATURES),
            # Drop constant features: solver time grows with the feature count, even for unused ones.
            VarianceThresholdSelector(featuresCol="hashed", outputCol="features"),
            LinearRegression(
                predictionCol="predicted",
                loss="huber",
                regParam=1e-5,
                standardization=False,
                maxIter=40,
            ),
        ]
    )
    model_dir = f"{output_dir or new_scratch_path(spark, 'visit-prices')}/model"
    model = fit_and_reload(pipeline, train_df.withColumn("label", label), model_dir)
    return model.transform(test_df).select(*VISIT_KEY, "price", "predicted")
