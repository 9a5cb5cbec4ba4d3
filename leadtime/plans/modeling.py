"""Model jobs and queries: training, scoring, evaluation and what-if scenarios.

:func:`train_delivery_model` is the model job. It starts from the written
feature table (so the forest's repeated passes read files, not the whole
feature plan), fits on the training side of the split, saves the model,
writes the predictions of every training order and the hold-out R squared.
Every output is written whole with overwrite, so a rerun after a stop
replaces model and predictions instead of mixing runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import dataset, explanation, history, intervals, model, reports
from leadtime.operators.model import ForestSettings
from leadtime.plans.features import (
    FEATURE_TABLE_CTES,
    SPLIT_CTE,
    TRAINING_CTE,
    build_feature_table,
    customer_seller_distance,
)
from leadtime.plans.data import DeliveryData
from leadtime.session import run_folder
from leadtime.sources.ingest import with_ctes
from leadtime.sources.sinks import export_csv, write_and_reload, write_table


@dataclass(frozen=True)
class ModelRun:
    """Where one run of the model job wrote its outputs."""

    features: str
    model: str
    predictions: str
    evaluation: str


def train_delivery_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> ModelRun:
    """The model job: raw exports to saved model, predictions and R squared."""
    run = ModelRun(
        features=f"{output_dir}/feature_job",
        model=f"{output_dir}/model",
        predictions=f"{output_dir}/predictions",
        evaluation=f"{output_dir}/evaluation",
    )
    training = dataset.training_table(build_feature_table(spark, source_dir, run.features))
    sided = dataset.with_side(training)
    fitted = model.fit_forest(sided, settings)
    fitted.write().overwrite().save(run.model)
    predictions = write_and_reload(spark, model.predictions_table(fitted, sided), run.predictions)
    write_table(model.evaluate_r2(predictions), run.evaluation)
    return run


def load_training(spark: SparkSession, run: ModelRun) -> DataFrame:
    """The training table of a model run, from its written feature table."""
    return dataset.training_table(spark.read.parquet(f"{run.features}/features"))


def _trained(spark: SparkSession, source_dir: str) -> ModelRun:
    return train_delivery_model(spark, source_dir, run_folder(spark, "model"))


def delivery_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model job into a fresh work folder; returns its predictions table."""
    return spark.read.parquet(_trained(spark, source_dir).predictions)


def evaluate_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out R squared written by the model job."""
    return spark.read.parquet(_trained(spark, source_dir).evaluation)


def score_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every training order with the saved forest, loaded afresh."""
    run = _trained(spark, source_dir)
    saved = PipelineModel.load(run.model)
    scored = model.score(saved, load_training(spark, run)).select("order_id", "predictions")
    return write_and_reload(spark, scored, f"{run.predictions}_rescored")


def prediction_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scored order written as headered CSV for the dashboard, as read back from the files."""
    run = _trained(spark, source_dir)
    scored = model.score(PipelineModel.load(run.model), load_training(spark, run))
    return export_csv(spark, scored, f"{run.predictions}_csv")


def input_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the forest's hold-out R squared depends on each input."""
    run = _trained(spark, source_dir)
    return model.input_importance(PipelineModel.load(run.model), spark.read.parquet(run.predictions))


def quarterly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backtest job: a forest for each quarter against the shop's own estimates."""
    out = run_folder(spark, "backtest")
    training = dataset.training_table(build_feature_table(spark, source_dir, out))
    return model.quarterly_backtest(write_and_reload(spark, training, f"{out}/training"))


def enriched_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model-improvement job: forests with travel distance and seller history added, on unseen orders."""
    out, d = run_folder(spark, "enriched"), DeliveryData(spark, source_dir)
    training = dataset.training_table(build_feature_table(spark, source_dir, out))
    travelled = customer_seller_distance(spark, source_dir)
    enriched = model.enriched_training(training, travelled, history.seller_history(d.purchases, d.order_lines))
    return model.compare_inputs(write_and_reload(spark, enriched, f"{out}/training"))


def open_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast job: arrival times of all orders under way, from the saved forest."""
    run = _trained(spark, source_dir)
    forecast = model.open_order_forecast(
        PipelineModel.load(run.model),
        DeliveryData(spark, source_dir).purchases,
        spark.read.parquet(f"{run.features}/features"),
    )
    return write_and_reload(spark, forecast, f"{run.predictions}_open")


def prediction_explanation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many hours each input adds to every order's prediction, from the saved forest."""
    run = _trained(spark, source_dir)
    return explanation.explain_predictions(PipelineModel.load(run.model), run.model, load_training(spark, run))


def forecast_arrival_windows(
    spark: SparkSession, source_dir: str, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """The interval job: fit, calibrate and save a forest, and write every order's window of delivery hours."""
    features = build_feature_table(spark, source_dir, f"{output_dir}/feature_job")
    sided = intervals.with_three_sides(features)
    fitted = model.fit_rows(sided.filter("side = 'fit'"), settings)
    fitted.write().overwrite().save(f"{output_dir}/model/forest")
    scored = write_and_reload(spark, model.score(fitted, sided), f"{output_dir}/scored")
    calibration = write_and_reload(spark, intervals.calibrate(scored), f"{output_dir}/model/calibration")
    return write_and_reload(spark, intervals.arrival_windows(scored, calibration), f"{output_dir}/windows")


def arrival_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery hours that nine orders in ten stay within, for every order with all inputs."""
    return forecast_arrival_windows(spark, source_dir, run_folder(spark, "windows"))


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions before and after saving and reloading the forest."""
    out = run_folder(spark, "round_trip")
    training = dataset.training_table(build_feature_table(spark, source_dir, f"{out}/feature_job"))
    fitted = model.fit_forest(dataset.with_side(training))
    fitted.write().overwrite().save(f"{out}/model")
    return model.round_trip(fitted, PipelineModel.load(f"{out}/model"), training)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven inputs as a list and the target, per training order."""
    out = run_folder(spark, "assemble")
    training = dataset.training_table(build_feature_table(spark, source_dir, out))
    return model.assemble_features(training)


def estimated_date_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    """R squared of the shop's estimate on the validation orders."""
    training = dataset.training_table(
        build_feature_table(spark, source_dir, run_folder(spark, "estimate"))
    )
    return model.estimated_date_r2(dataset.with_side(training))


def validate_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every training order checked as a what-if scenario."""
    training = dataset.training_table(
        build_feature_table(spark, source_dir, run_folder(spark, "scenarios"))
    )
    return model.validate_scenarios(training)


def score_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted days for every valid scenario with the saved forest."""
    run = _trained(spark, source_dir)
    return model.score_scenarios(PipelineModel.load(run.model), load_training(spark, run))


def monthly_delivery_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean predicted, actual and estimated hours of the scored orders."""
    run = _trained(spark, source_dir)
    return reports.monthly_delivery_comparison(
        spark.read.parquet(run.predictions), load_training(spark, run)
    )


# DuckDB SQL for the model queries that do not depend on the fitted forest.

_VALIDATION_CTE = """
validation AS (
  SELECT t.* FROM training t JOIN split s ON t.order_id = s.order_id WHERE s.is_validation
)"""

ESTIMATED_DATE_R2_SQL = with_ctes(*FEATURE_TABLE_CTES, TRAINING_CTE, SPLIT_CTE, _VALIDATION_CTE) + """
SELECT CAST(count(*) AS BIGINT) AS validation_rows,
  CASE WHEN var_pop(label_actual_delivery_duration) * count(*) > 0 THEN
    1 - sum(pow(label_actual_delivery_duration - label_estimated_delivery_duration, 2))
      / (var_pop(label_actual_delivery_duration) * count(*)) END AS r2
FROM validation"""

ASSEMBLE_FEATURES_SQL = with_ctes(*FEATURE_TABLE_CTES, TRAINING_CTE) + """
SELECT order_id,
  [CAST(feat_total_payment_value AS DOUBLE), CAST(feat_num_items_per_order AS DOUBLE),
   CAST(feat_num_cat_per_order AS DOUBLE), CAST(feat_num_sellers_per_order AS DOUBLE),
   CAST(feat_num_seller_cities_per_order AS DOUBLE), CAST(feat_customer_holiday_impact AS DOUBLE),
   CAST(feat_seller_holiday_impact AS DOUBLE)] AS features,
  label_actual_delivery_duration AS label
FROM training"""

_BOUNDS_SQL = [
    ("feat_total_payment_value", 1, 20000),
    ("feat_num_items_per_order", 1, 30),
    ("feat_num_cat_per_order", 1, 5),
    ("feat_num_sellers_per_order", 1, 5),
    ("feat_num_seller_cities_per_order", 1, 5),
    ("feat_customer_holiday_impact", 0, 3),
    ("feat_seller_holiday_impact", 0, 15),
]

_FAILED_SQL = (
    "list_filter(["
    + ", ".join(
        f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN NULL ELSE '{c}' END" for c, lo, hi in _BOUNDS_SQL
    )
    + "], lambda x: x IS NOT NULL)"
)

VALIDATE_SCENARIOS_SQL = with_ctes(*FEATURE_TABLE_CTES, TRAINING_CTE) + f"""
SELECT order_id, len({_FAILED_SQL}) = 0 AS is_valid, {_FAILED_SQL} AS failed_inputs
FROM training"""
