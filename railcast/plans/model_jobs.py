"""Diagnostics and model jobs over the daily corridor series of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators import demand, diagnostics, evaluation, features, forecasting, models, series
from railcast.session import scratch_path, stored
from railcast.sources.tables import RailTables


def _daily(spark: SparkSession, path: str) -> DataFrame:
    return demand.daily_demand(RailTables(spark, path))


def _stored_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily series built once; learning levels, fitting and scoring then read its few rows."""
    return stored(_daily(spark, path), "daily")


def autocorrelation(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.autocorrelation(_daily(spark, path))


def partial_autocorrelation(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.partial_autocorrelation(_daily(spark, path))


def stationarity_test(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.stationarity_test(_daily(spark, path))


def periodogram(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.periodogram(_daily(spark, path))


def residual_diagnostics(spark: SparkSession, path: str) -> DataFrame:
    daily = _daily(spark, path)
    return diagnostics.residual_diagnostics(evaluation.residual_table(daily, evaluation.naive_forecast(daily)))


def stl_decomposition(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.stl_decomposition(_daily(spark, path))


def seasonal_components(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.seasonal_components(_daily(spark, path))


def arima_order_selection(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.arima_order_selection(_daily(spark, path))


def price_elasticity(spark: SparkSession, path: str) -> DataFrame:
    return diagnostics.price_elasticity(_daily(spark, path))


def linear_demand_model(spark: SparkSession, path: str) -> DataFrame:
    return models.linear_demand_model(_stored_daily(spark, path), spark)


def _linear_fit(spark: SparkSession, path: str):
    daily = _stored_daily(spark, path)
    matrix = series.with_split(features.linear_feature_matrix(daily, spark), series.KEYS)
    names = features.input_names(matrix)
    return matrix, names, models.fit_linear_per_series(matrix, names, "passengers")


def feature_ranking(spark: SparkSession, path: str, model: str = "linear") -> DataFrame:
    """Features ranked by |coefficient| per corridor (linear) or by boosted-tree gain (``model='boosted'``)."""
    if model == "boosted":
        return models.tree_feature_ranking(_stored_daily(spark, path), spark)
    _, _, coef = _linear_fit(spark, path)
    return models.feature_ranking(coef).withColumn("model", F.lit("linear"))


def feature_contributions(spark: SparkSession, path: str, model: str = "linear") -> DataFrame:
    """What each feature adds to each day's prediction by the linear model or, with ``model='boosted'``, by boosted trees."""
    if model == "boosted":
        rows = stored(models.tree_training_rows(_stored_daily(spark, path), spark), "tree-rows")
        names = features.input_names(rows)
        return models.tree_contributions(models.fit_tree_model(rows, models.boosted_trees("final"), names), rows, names)
    matrix, names, coef = _linear_fit(spark, path)
    return models.feature_contributions(matrix, coef, names)


def holt_winters_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.holt_winters_forecast(_stored_daily(spark, path))


def price_corrected_forecast(spark: SparkSession, path: str) -> DataFrame:
    daily = _stored_daily(spark, path)
    return models.price_corrected_forecast(models.holt_winters_forecast(daily), daily)


def sarima_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Held-out and coming days by an ARIMA model with sparse lags and a weekly season."""
    return _time_series_forecast(spark, path, "sarima")


def arimax_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Held-out and coming days by regression on lags, services and prices with ARIMA errors."""
    return _time_series_forecast(spark, path, "arimax")


def _time_series_forecast(spark: SparkSession, path: str, model: str) -> DataFrame:
    daily = _stored_daily(spark, path)
    last_day = daily.agg(F.max(series.DATE)).first()[0]
    return forecasting.holdout_and_coming_days(daily, RailTables(spark, path).service_calendar, model, last_day)


def _with_coming_days(spark: SparkSession, path: str) -> DataFrame:
    return stored(models.coming_days(_stored_daily(spark, path), RailTables(spark, path).service_calendar), "coming-days")


def random_forest_demand(spark: SparkSession, path: str) -> DataFrame:
    return models.random_forest_demand(_with_coming_days(spark, path), spark)


def boosted_tree_demand(spark: SparkSession, path: str) -> DataFrame:
    return models.boosted_tree_demand(_with_coming_days(spark, path), spark, "final")


def hierarchical_forecast(spark: SparkSession, path: str) -> DataFrame:
    segments = demand.segment_daily_series(demand.daily_demand_full(RailTables(spark, path)))
    return models.hierarchical_forecast(stored(segments, "segments"))


def model_comparison(spark: SparkSession, path: str) -> DataFrame:
    return models.model_comparison(_stored_daily(spark, path), spark)


def model_store_roundtrip(spark: SparkSession, path: str) -> DataFrame:
    """Fit a pipeline on the daily series, store it with its inputs, reload it and score the daily rows again."""
    daily = _stored_daily(spark, path)
    pipeline, inputs = models.daily_pipeline()
    model = pipeline.fit(series.with_split(daily).filter("split = 'train'").drop("split").filter("passengers is not null"))
    store = scratch_path(spark, "model-store")
    models.save_model(model, store, inputs)
    loaded, _ = models.load_model(spark, store)
    keys = [*series.KEYS, series.DATE]
    before = model.transform(daily).select(*keys, F.col("prediction").alias("prediction_before"))
    after = loaded.transform(daily).select(*keys, F.col("prediction").alias("prediction_after"))
    joined = evaluation.join_null_safe(before, after, keys, "inner")
    return joined.withColumn("identical", F.col("prediction_before") == F.col("prediction_after"))


def forecast_all_corridors(spark: SparkSession, path: str) -> DataFrame:
    """Weekly run: fit and store all models, publish every corridor's forecast by its best one, and the metrics."""
    daily = _stored_daily(spark, path)
    last_day = daily.agg(F.max(series.DATE)).first()[0]
    folder = scratch_path(spark, "weekly-forecast")
    return forecasting.publish_forecasts(daily, RailTables(spark, path).service_calendar, folder, last_day)["forecast"]
