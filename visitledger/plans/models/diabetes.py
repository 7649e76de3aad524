"""Identify patients who are treated for diabetes but have no diabetes diagnosis code."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.codes import DIABETES
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import union_by_name
from visitledger.plans.facts import get_drug_lines
from visitledger.session import run_concurrently
from visitledger.sources.schemas import PATIENT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.workspace import materialize

_NUM_FEATURES = 2**14


def build_patient_drug_features(tables: Tables) -> DataFrame:
    """Return drug ``terms`` and the diabetes label ``coded`` for each patient with a drug line.

    The terms are each drug's full name and its first word, which identifies the active ingredient
    regardless of strength.
    """
    drug_names = F.collect_set("drug_name")
    ingredients = F.transform(drug_names, lambda name: F.substring_index(name, " ", 1))
    features = (
        get_drug_lines(tables)
        .filter(all_non_empty("hn"))
        .groupBy(*PATIENT_KEY)
        .agg(F.array_union(drug_names, ingredients).alias("terms"))
    )
    diagnosed = (
        tables["ovstdiag"]
        .filter(DIABETES.holds("icd10"))
        .select(PATIENT_KEY)
        .distinct()
    )
    return features.join(
        diagnosed.withColumn("coded", F.lit(True)), PATIENT_KEY, "left"
    ).fillna(False)


def uncoded_diabetes_model(
    spark: SparkSession, source: Source, *, folds: int = 4
) -> DataFrame:
    """Score each patient's probability of diabetes using drug features only.

    A high score where ``coded`` is false warrants review. Facilities are hashed into ``folds``
    folds, and each fold is scored by a logistic regression fitted on the others. A facility that
    never codes diabetes therefore cannot bias its own scores with its missing labels.
    """
    fold = F.col("fold")
    patients = build_patient_drug_features(open_tables(spark, source)).withColumns(
        {
            "fold": F.pmod(F.xxhash64("hospcode"), F.lit(folds)),
            "label": F.col("coded").cast("int"),
        }
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    patients = hashing_tf.transform(materialize(patients, "patient-drugs"))

    def score_fold(test_fold: int) -> DataFrame:
        train_df = patients.filter(fold != test_fold)
        test_df = patients.filter(fold == test_fold)
        if train_df.isEmpty():
            return test_df.select(*PATIENT_KEY, "coded", F.lit(0.5).alias("score"))
        classifier = LogisticRegression(
            family="binomial", regParam=1e-3, standardization=False, maxIter=20
        )
        probability = vector_to_array("probability")[1].alias("score")
        return (
            classifier.fit(train_df)
            .transform(test_df)
            .select(*PATIENT_KEY, "coded", probability)
        )

    return union_by_name(run_concurrently(spark, score_fold, range(folds)))
