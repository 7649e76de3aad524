"""Shared helpers for date-based train/test splits and for fitting and persisting pipelines."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.functions.dates import date_literal

# Models train on visits before this date and score visits on or after it.
DEFAULT_SPLIT_DATE = date(2025, 8, 1)


def split_by_date(visits: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    """Split visits into a training set (before ``split_date``) and a test set (on or after it)."""
    is_train = F.col("vstdate") < date_literal(split_date)
    return visits.filter(is_train), visits.filter(~is_train)


def fit_and_reload(
    pipeline: Pipeline, train_df: DataFrame, model_dir: str
) -> PipelineModel:
    """Fit, save and reload a pipeline so that predictions match those of the persisted model."""
    pipeline.fit(train_df).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)
