"""Predict the principal diagnosis from the chief complaint."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.text import all_non_empty
from visitledger.plans.facts import get_principal_diagnoses
from visitledger.plans.models.training import (
    DEFAULT_SPLIT_DATE,
    fit_and_reload,
    split_by_date,
)
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.workspace import materialize, new_scratch_path

# Match combining marks as well as letters so that Thai vowels and tone marks do not split a token.
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def get_labelled_complaints(tables: Tables) -> DataFrame:
    """Return the complaint ``text``, ``actual`` category and date of each visit with all three."""
    labels = (
        get_principal_diagnoses(tables)
        .filter(F.col("vstdate").isNotNull())
        .groupBy(*VISIT_KEY)
        .agg(F.min("category").alias("actual"), F.min("vstdate").alias("vstdate"))
    )
    screenings = tables["opdscreen"].filter(all_non_empty("cc"))
    return labels.join(
        screenings.groupBy(*VISIT_KEY).agg(F.max("cc").alias("text")), VISIT_KEY
    )


def complaint_diagnosis_model(
    spark: SparkSession,
    source: Source,
    *,
    split: date = DEFAULT_SPLIT_DATE,
    features: int = 2_048,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on earlier complaints and predict a diagnosis for each visit on or after ``split``.

    The model is naive Bayes over a bag of words hashed into ``features`` buckets. It trains in one
    pass, and its size does not depend on the number of visits. Predictions are null if the
    training set is empty.
    """
    visits = materialize(
        get_labelled_complaints(open_tables(spark, source)), "complaints"
    )
    train_df, test_df = split_by_date(visits, split)
    if train_df.isEmpty():
        defaults = {"predicted": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
        return test_df.select(*VISIT_KEY, "actual").withColumns(defaults)

    indexer = StringIndexer(inputCol="actual", outputCol="label").fit(train_df)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=features,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )
    model_dir = f"{output_dir or new_scratch_path(spark, 'complaints')}/model"
    model = fit_and_reload(pipeline, indexer.transform(train_df), model_dir)
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(test_df).select(
        *VISIT_KEY, "actual", "predicted", confidence
    )
