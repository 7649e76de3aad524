"""Tests for model accuracy on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_sorted_rows, get_sample_dir
from visitledger.plans import models
from visitledger.plans.models.segments import FEATURE_COLUMNS
from visitledger.sources.tables import open_tables
from visitledger.sqlspec import build_spec_sql


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.01")


def transform_source_table(spark, source_dir, table_name, transform):
    tables = open_tables(spark, source_dir)
    return tables.narrowed(lambda name, df: transform(df) if name == table_name else df)


def test_complaint_model_predicts_most_diagnoses(spark, sample):
    predictions = models.complaint_diagnosis_model(spark, sample).toPandas()
    expected = connect_duckdb(sample).sql(f"""
        SELECT hospcode, vn, min(category) FROM ({build_spec_sql("read_diagnoses")})
        SEMI JOIN (FROM opdscreen WHERE cc <> '') USING (hospcode, vn)
        WHERE principal AND vn <> '' AND category <> '' AND vstdate IS NOT NULL
        GROUP BY ALL HAVING min(vstdate) >= '2025-08-01'
    """)
    assert sorted(
        zip(predictions.hospcode, predictions.vn, predictions.actual)
    ) == sorted(expected.fetchall())
    assert (predictions.predicted == predictions.actual).mean() >= 0.5
    assert predictions.confidence.between(0, 1).all()


def test_complaint_model_uses_full_text_and_only_training_period_labels(spark, source):
    padding = "ปวด " * 3000
    visits = [
        ("2025-07-01", "J00", padding + "ไอ"),
        ("2025-07-02", "A09", padding + "Diarrhoea"),
        ("2025-08-01", "Z00", padding + "diarrhoea"),
        ("2025-08-02", "Z00", padding + "\r\nไอ"),
    ]
    source_dir = source(
        ovstdiag=[
            {"vn": day, "vstdate": day, "icd10": code, "diagtype": "1"}
            for day, code, _ in visits
        ],
        opdscreen=[{"vn": day, "cc": text} for day, _, text in visits],
    )
    predictions = collect_sorted_rows(
        models.complaint_diagnosis_model(spark, source_dir), "vn", "predicted"
    )
    assert predictions == [("2025-08-01", "A09"), ("2025-08-02", "J00")]


def test_diabetes_model_meets_auc_threshold_without_same_facility_labels(spark, sample):
    predictions = (
        models.uncoded_diabetes_model(spark, sample)
        .orderBy("hospcode", "hn")
        .toPandas()
    )
    n_positive = predictions.coded.sum()
    mann_whitney_u = (
        predictions.score.rank()[predictions.coded].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * (len(predictions) - n_positive)) >= 0.9

    uncoded_tables = transform_source_table(
        spark, sample, "ovstdiag", lambda df: df.where("hospcode <> '00107'")
    )
    rerun_predictions = (
        models.uncoded_diabetes_model(spark, uncoded_tables)
        .orderBy("hospcode", "hn")
        .toPandas()
    )
    facility_mask = predictions.hospcode == "00107"
    assert (
        predictions.coded[facility_mask].any()
        and not rerun_predictions.coded[facility_mask].any()
    )
    assert np.allclose(
        predictions.score[facility_mask], rerun_predictions.score[facility_mask]
    )


def test_price_model_beats_median_baseline_without_target_leakage(spark, sample):
    predictions = (
        models.visit_price_model(spark, sample).orderBy("hospcode", "vn").toPandas()
    )
    ((median,),) = connect_duckdb(sample).sql("""
        SELECT median(price::DOUBLE) FROM (
          SELECT sum(sum_price) AS price FROM opitemrece
          WHERE vn <> '' AND vstdate IS NOT NULL AND sum_price IS NOT NULL
          GROUP BY hospcode, vn HAVING min(vstdate) < '2025-08-01')
    """).fetchall()
    price = predictions.price.astype(float)
    assert (price - predictions.predicted).abs().mean() <= 0.9 * (
        price - median
    ).abs().mean()

    def perturb_charges(charges_df):
        charge_date = F.when(F.col("sum_price").isNotNull(), F.col("vstdate"))
        is_holdout = (
            F.min(charge_date).over(Window.partitionBy("hospcode", "vn"))
            >= "2025-08-01"
        )
        price = F.col("sum_price") * F.when(is_holdout, 7).otherwise(1)
        return charges_df.withColumns(
            {"qty": F.lit(0), "icode": F.lit("x"), "sum_price": price}
        )

    rerun_df = models.visit_price_model(
        spark, transform_source_table(spark, sample, "opitemrece", perturb_charges)
    )
    assert np.allclose(
        predictions.predicted, rerun_df.orderBy("hospcode", "vn").toPandas().predicted
    )


def test_forecast_beats_mean_baseline_without_target_leakage(spark, sample):
    sort_columns = ["hospcode", "service_date"]
    predictions = (
        models.visit_volume_forecast(spark, sample).orderBy(sort_columns).toPandas()
    )
    facility_means = connect_duckdb(sample).sql("""
        SELECT hospcode, count(DISTINCT (vn, vstdate)) / 153 FROM ovst
        WHERE vn <> '' AND vstdate < '2025-08-01' GROUP BY hospcode
    """)
    baseline = predictions.hospcode.map(dict(facility_means.fetchall()))
    assert (
        len(predictions) == 31 * len(facility_means)
        and (predictions.forecast >= 0).all()
    )
    assert ((predictions.actual - predictions.forecast) ** 2).sum() <= 0.85 * (
        (predictions.actual - baseline) ** 2
    ).sum()

    training_tables = transform_source_table(
        spark, sample, "ovst", lambda df: df.where("vstdate < '2025-08-01'")
    )
    rerun_predictions = (
        models.visit_volume_forecast(spark, training_tables)
        .orderBy(sort_columns)
        .toPandas()
    )
    assert (
        np.allclose(predictions.forecast, rerun_predictions.forecast)
        and (rerun_predictions.actual == 0).all()
    )


def test_segments_have_exact_features_and_low_within_cluster_variance(spark, sample):
    segments = (
        models.patient_segments(spark, sample).orderBy("hospcode", "hn").toPandas()
    )
    expected = connect_duckdb(sample).sql("""
        SELECT hospcode, hn, days, coalesce(codes, 0), coalesce(items, 0), greatest(spend, 0)
        FROM (SELECT hospcode, hn, count(DISTINCT vstdate) AS days FROM ovst GROUP BY ALL)
        LEFT JOIN (SELECT hospcode, hn, count(DISTINCT icd10) AS codes FROM ovstdiag GROUP BY ALL)
          USING (hospcode, hn)
        LEFT JOIN (SELECT hospcode, hn, count(DISTINCT icode) AS items, sum(sum_price) AS spend
                   FROM opitemrece GROUP BY ALL) USING (hospcode, hn)
        WHERE hn <> '' ORDER BY ALL
    """)
    assert (
        list(segments.drop(columns="segment").itertuples(index=False))
        == expected.fetchall()
    )

    features = np.log1p(segments[FEATURE_COLUMNS].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert set(segments.segment) == {1, 2, 3, 4, 5, 6}
    assert (residuals**2).to_numpy().sum() <= 0.25 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("name", models.__all__)
def test_models_return_non_null_results_for_messy_input(spark, messy, name):
    predictions = getattr(models, name)(spark, messy).toPandas()
    assert len(predictions) > 0 and predictions.notna().all(axis=None)


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_single_patient_and_empty_input(spark, source, name):
    visits = [
        {"vn": day, "hn": "H", "vstdate": day} for day in ("2025-07-31", "2025-08-01")
    ]
    single_patient_dir = source(
        ovst=visits,
        ovstdiag=[visit | {"icd10": "E11", "diagtype": "1"} for visit in visits],
        opitemrece=[visit | {"icode": "A", "sum_price": "5"} for visit in visits],
        opdscreen=[{"vn": visit["vn"], "cc": "?"} for visit in visits],
        drugitems=[{"icode": "A"}],
    )
    predictions = getattr(models, name)(spark, single_patient_dir).toPandas()
    assert len(predictions) > 0 and predictions.notna().all(axis=None)
    assert getattr(models, name)(spark, source()).collect() == []
