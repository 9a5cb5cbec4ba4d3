"""The model job and its queries: laws of the forest, scoring, R squared and scenarios.

The forest has no SQL statement of its results, so these tests check the
properties every run must have, recompute the statistics by brute force on
the collected rows, and plant a known target to measure hold-out accuracy.
"""

from __future__ import annotations

import struct
import tempfile
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadtime.operators import dataset, explanation, reports
from leadtime.operators.dataset import MODEL_INPUTS, TARGET
from leadtime.plans import modeling
from leadtime.plans.data import DeliveryData

PREDICTION_COLUMNS = [
    ("order_id", "string"),
    ("feat_total_payment_value", "double"),
    ("feat_num_items_per_order", "bigint"),
    ("feat_num_cat_per_order", "bigint"),
    ("feat_num_sellers_per_order", "bigint"),
    ("feat_num_seller_cities_per_order", "bigint"),
    ("feat_customer_holiday_impact", "bigint"),
    ("feat_seller_holiday_impact", "bigint"),
    ("label_actual_delivery_duration", "double"),
    ("is_validation", "boolean"),
    ("predictions", "double"),
]


@pytest.fixture(scope="module")
def run(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="model-job-")
    return modeling.train_delivery_model(spark, sf_dir, out)


@pytest.fixture(scope="module")
def predictions(spark, run):
    return spark.read.parquet(run.predictions).toPandas()


@pytest.fixture(scope="module")
def training(spark, run):
    return modeling.load_training(spark, run)


def test_one_row_per_training_order(spark, run, training, predictions):
    got = spark.read.parquet(run.predictions)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == PREDICTION_COLUMNS
    assert len(predictions) == training.count()
    assert predictions["order_id"].is_unique
    sides = dataset.train_validation_split(training).toPandas().set_index("order_id")
    assert (predictions.set_index("order_id")["is_validation"] == sides["is_validation"]).all()


def test_predictions_within_training_target_range(predictions):
    train = predictions[~predictions["is_validation"]]
    lo, hi = train[TARGET].min(), train[TARGET].max()
    assert predictions["predictions"].between(lo, hi).all()


def test_r2_matches_brute_force(spark, run, predictions):
    got = spark.read.parquet(run.evaluation).first()
    val = predictions[predictions["is_validation"]]
    sse = ((val[TARGET] - val["predictions"]) ** 2).sum()
    sst = ((val[TARGET] - val[TARGET].mean()) ** 2).sum()
    assert got.validation_rows == len(val)
    assert got.r2 == pytest.approx(1 - sse / sst, rel=1e-9)
    assert got.r2 <= 1


def test_rerun_is_deterministic_and_whole(spark, sf_dir, predictions):
    # Two runs into one folder: the second replaces the first, with no repeated
    # rows, and both equal the predictions of an independent run.
    folder = tempfile.mkdtemp(prefix="model-rerun-")
    modeling.train_delivery_model(spark, sf_dir, folder)
    again = modeling.train_delivery_model(spark, sf_dir, folder)
    second = spark.read.parquet(again.predictions).toPandas()
    merged = second.merge(predictions, on="order_id", suffixes=("", "_first"))
    assert len(second) == len(predictions) == len(merged)
    assert (merged["predictions"] == merged["predictions_first"]).all()


def test_monthly_comparison_matches_brute_force(spark, run, training, predictions):
    got = reports.monthly_delivery_comparison(
        spark.read.parquet(run.predictions), training
    ).toPandas()
    times = training.select(
        "order_id", "order_purchase_timestamp", "label_estimated_delivery_duration"
    ).toPandas()
    rows = predictions.merge(times, on="order_id")
    rows["month_end"] = (
        pd.to_datetime(rows["order_purchase_timestamp"]).dt.to_period("M").dt.to_timestamp("M").dt.date
    )
    first, last = rows["month_end"].min(), rows["month_end"].max()
    months = pd.period_range(first, last, freq="M").to_timestamp("M").date
    assert list(got["month_end"]) == list(months)
    by_month = rows.groupby("month_end")
    for r in got.itertuples():
        if r.month_end not in by_month.groups:
            assert r.order_count == 0
            assert pd.isna(r.mean_predicted_hours) and pd.isna(r.mean_actual_hours)
            continue
        g = by_month.get_group(r.month_end)
        assert r.order_count == len(g)
        assert r.mean_predicted_hours == pytest.approx(g["predictions"].mean(), rel=1e-9)
        assert r.mean_actual_hours == pytest.approx(g[TARGET].mean(), rel=1e-9)
        assert r.mean_estimated_hours == pytest.approx(
            g["label_estimated_delivery_duration"].mean(), rel=1e-9
        )


def test_model_inputs_are_in_fixed_order():
    assert MODEL_INPUTS == [c for c, _ in PREDICTION_COLUMNS[1:8]]


def test_orders_between_the_same_thresholds_walk_once(monkeypatch):
    # Made-up trees of one split each, at 3 of the first input and at 0 of the last.
    trees = [
        explanation.Tree(np.array([5.0, 2.0, 9.0]), np.array([i, -1, -1]), np.array([cut, 0.0, 0.0]), np.array([1, -1, -1]), np.array([2, -1, -1]))
        for i, cut in ((0, 3.0), (6, 0.0))
    ]
    inputs = np.random.default_rng(1).integers(-1, 8, (5000, 7)).astype(float)
    wanted = np.zeros(inputs.shape)
    for tree in trees:
        tree.credit(inputs, wanted)
    walked, credit = [], explanation.Tree.credit
    monkeypatch.setattr(explanation.Tree, "credit", lambda self, rows, effects: walked.append(len(rows)) or credit(self, rows, effects))
    thresholds = explanation.split_thresholds(trees)
    assert (explanation.input_effects(trees, thresholds, inputs) == wanted / 2).all()
    assert walked == [4, 4]
    assert explanation.input_effects(trees, thresholds, inputs[:0]).shape == (0, 7)


def _made_up_orders(spark, n):
    """Orders whose hours follow the payment and the items, with a payment of many values; made up for the tests."""
    rows = spark.range(n).select(
        F.col("id").cast("string").alias("order_id"),
        (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100).alias(MODEL_INPUTS[0]),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)).alias(MODEL_INPUTS[1]),
        *(F.lit(1).cast("long").alias(c) for c in MODEL_INPUTS[2:]),
    )
    return rows.withColumn(TARGET, 48 + F.col(MODEL_INPUTS[0]) / 10 + 6 * F.col(MODEL_INPUTS[1]))
