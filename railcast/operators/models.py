"""Demand models for all corridors at once.

Two execution shapes:

* Pooled models (random forest, gradient-boosted trees) train in Spark ML on
  the feature rows of every corridor, with the corridor as a one-hot feature.
* Per-series models (least squares on price-adjusted demand, Holt-Winters,
  ARIMA, regression with ARIMA errors) are fitted by small numpy kernels in
  ``applyInPandas``: Spark aggregates the facts to daily rows, shuffles them
  by series and fits every series in parallel.  A series is one row per day,
  so a task's input is bounded by the calendar, not by ticket volume.

Every model returns scored rows ``(keys, date, split, passengers, prediction)``
so the evaluation operators apply to all of them alike.
"""

from __future__ import annotations

import json
import math
import os
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.operators import evaluation, features, forecasting, series, smoothing, trees
from railcast.operators.demand import with_ratios
from railcast.operators.mart import with_calendar
from railcast.session import stored

DATE = series.DATE
KEYS = series.KEYS
SCORED_SCHEMA = "split string, passengers double, prediction double"

# Gradient-boosting presets: (iterations, learning rate, tree depth, rows per leaf).
BOOSTING_PRESETS = {
    "fast": {"maxIter": 300, "stepSize": 0.3, "maxDepth": 5, "minInstancesPerNode": 1},
    "slow": {"maxIter": 500, "stepSize": 0.05, "maxDepth": 5, "minInstancesPerNode": 1},
    "final": {"maxIter": 100, "stepSize": 0.1, "maxDepth": 2, "minInstancesPerNode": 10},
}
FOREST_PARAMS = {"numTrees": 200, "maxDepth": 10, "seed": 42}
BOOSTING_ROWS_PER_TASK = 20_000
HOLT_WINTERS_PERIOD = 357
DEFAULT_HORIZON = 14


def _key_schema(keys) -> str:
    return ", ".join(f"{k} string" for k in keys)


# --------------------------------------------------------------------------
# Least squares per series
# --------------------------------------------------------------------------


def _design(pdf: pd.DataFrame, names) -> np.ndarray:
    X = pdf[list(names)].astype(float).fillna(0.0).to_numpy()
    return np.column_stack([np.ones(len(pdf)), X])


def fit_linear_per_series(rows: DataFrame, feature_names, target: str, keys=KEYS, ridge: float = 0.0) -> DataFrame:
    """Least squares (optionally ridge) of ``target`` on ``feature_names`` per series, trained on split 'train'.

    Returns one row per series and coefficient (``intercept`` first); the
    solve is minimum-norm, so collinear dummies on short series are fine.
    """
    names = list(feature_names)
    cols = [*keys, "split", target, *names]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[(pdf["split"] == "train") & pdf[target].notna()]
        beta = np.full(len(names) + 1, np.nan)
        if len(train) > 0:
            X = _design(train, names)
            y = train[target].astype(float).to_numpy()
            if ridge > 0:
                pen = ridge * np.eye(X.shape[1])
                pen[0, 0] = 0.0
                beta = np.linalg.pinv(X.T @ X + pen) @ X.T @ y
            else:
                beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] * len(beta) for k in keys},
                             "feature": ["intercept", *names], "coefficient": beta})

    return rows.select(*cols).groupBy(*keys).applyInPandas(
        fit, f"{_key_schema(keys)}, feature string, coefficient double"
    )


def score_linear(rows: DataFrame, coefficients: DataFrame, feature_names, keys=KEYS) -> DataFrame:
    """Linear predictions: intercept + sum of coefficient x feature (missing features count 0)."""
    wide = coefficients.groupBy(*keys).agg(
        *[F.max(F.when(F.col("feature") == n, F.col("coefficient"))).alias(f"_b_{i}")
          for i, n in enumerate(["intercept", *feature_names])]
    )
    joined = evaluation.join_null_safe(rows, wide, list(keys), "inner")
    pred = F.col("_b_0")
    for i, n in enumerate(feature_names, start=1):
        pred = pred + F.coalesce(F.col(f"`{n}`").cast("double"), F.lit(0.0)) * F.col(f"_b_{i}")
    return joined.withColumn("prediction", pred).drop(*[f"_b_{i}" for i in range(len(feature_names) + 1)])


def linear_demand_model(daily: DataFrame, spark: SparkSession, e: float = series.DEFAULT_ELASTICITY,
                        feature_names=None, keys=KEYS) -> DataFrame:
    """Least squares on price-adjusted passengers per series, predicted back at actual prices."""
    matrix = features.linear_feature_matrix(daily, spark, keys)
    names = list(feature_names or features.input_names(matrix, keys))
    rows = series.with_split(matrix, keys).withColumn(
        "adjusted", series.price_adjust(F.col("passengers"), F.col("price_ratio"), e)
    ).filter(F.col("price_ratio").isNotNull())
    coef = fit_linear_per_series(rows, names, "adjusted", keys)
    scored = score_linear(rows, coef, names, keys)
    return scored.select(
        *keys, DATE, "split", F.col("passengers").cast("double").alias("passengers"),
        series.price_restore(F.col("prediction"), F.col("price_ratio"), e).alias("prediction"),
        F.col("prediction").alias("adjusted_prediction"),
    )


def feature_ranking(coefficients: DataFrame, keys=KEYS) -> DataFrame:
    """Features ranked by absolute coefficient per series (intercept excluded)."""
    w = Window.partitionBy(*keys).orderBy(F.abs("coefficient").desc_nulls_last(), "feature")
    return coefficients.filter(F.col("feature") != "intercept").select(
        *keys, "feature", F.col("coefficient").alias("weight"), F.row_number().over(w).alias("rank")
    )


def feature_contributions(rows: DataFrame, coefficients: DataFrame, feature_names, keys=KEYS) -> DataFrame:
    """Exact Shapley values of a linear model: coefficient x (value - training mean), per feature and row.

    Contributions of a row sum to its prediction minus the mean training
    prediction.  Each row also carries the feature's mean absolute
    contribution over the series.
    """
    names = list(feature_names)
    long = rows.select(
        *keys, DATE, "split",
        F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").cast("double").alias("value"))
                           for n in names])),
    ).withColumn("value", F.coalesce("value", F.lit(0.0)))
    means = long.filter(F.col("split") == "train").groupBy(*keys, "feature").agg(F.avg("value").alias("mean"))
    with_coef = evaluation.join_null_safe(long, coefficients, [*keys, "feature"], "inner")
    with_mean = evaluation.join_null_safe(with_coef, means, [*keys, "feature"], "left")
    contrib = with_mean.withColumn("contribution", F.col("coefficient") * (F.col("value") - F.coalesce("mean", F.lit(0.0))))
    w = Window.partitionBy(*keys, "feature")
    return contrib.select(
        *keys, DATE, "feature", "contribution",
        F.avg(F.abs("contribution")).over(w).alias("mean_abs_contribution"),
    )


# --------------------------------------------------------------------------
# Pooled tree models (Spark ML)
# --------------------------------------------------------------------------


def tree_training_rows(daily: DataFrame, spark: SparkSession, keys=KEYS) -> DataFrame:
    """Days usable for fitting with all inputs the data offer; what is not known yet (first lags) is 0."""
    matrix = features.tree_feature_matrix(daily, spark, keys, past_only=True)
    names = features.input_names(matrix, keys)
    aligned = features.align_features(matrix, names, keep=(*keys, DATE, "passengers"))
    aligned = aligned.fillna(0.0, subset=[n for n in names if n not in ("rolling6", "price_ratio")])
    last = aligned.filter(F.col("passengers").isNotNull()).agg(F.max(DATE)).scalar()  # later days are to be forecast
    usable = aligned.filter(F.col("passengers").isNotNull() & F.col("rolling6").isNotNull() & F.col("price_ratio").isNotNull())
    ahead = aligned.filter(F.col(DATE) > last).withColumn("split", F.lit("future"))
    return series.with_split(usable, keys).unionByName(ahead).withColumn(
        "corridor_key", F.coalesce(F.col(keys[0]).cast("string"), F.lit("unknown"))
    )


def _tree_pipeline(regressor, feature_names) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="corridor_key", outputCol="corridor_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["corridor_idx"], outputCols=["corridor_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*feature_names, "corridor_vec"], outputCol="features", handleInvalid="keep"),
        regressor,
    ])


def _scored(predicted: DataFrame, keys=KEYS) -> DataFrame:
    return predicted.select(
        *keys, DATE, "split", F.col("passengers").cast("double").alias("passengers"), "prediction"
    )


def fit_tree_model(rows: DataFrame, regressor, feature_names=None) -> PipelineModel:
    names = list(feature_names or features.input_names(rows))
    train = rows.filter(F.col("split") == "train").withColumn("label", F.col("passengers").cast("double"))
    return _tree_pipeline(regressor, names).fit(train)


RECENT_FEATURES = ("lag_7", "lag_14", "rolling6")  # what forecasts of earlier days feed


def _tree_inputs(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``inputs``, the numbers that the fitted trees see."""
    assembled = PipelineModel(model.stages[:-1]).transform(rows)
    return assembled.withColumn("inputs", vector_to_array("features"))


def coming_days(daily: DataFrame, service_calendar: DataFrame, horizon: int = DEFAULT_HORIZON, keys=KEYS) -> DataFrame:
    """The daily series with ``horizon`` more days after its last one, without sales, with planned services and prices."""
    last = daily.agg(F.max(DATE)).scalar()
    ahead = daily.select(*keys).distinct().withColumn("_last", last).select(
        *keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias(DATE)
    )
    both = daily.unionByName(with_calendar(ahead, service_calendar).drop("comparable_day"), allowMissingColumns=True)
    weekday = Window.partitionBy(*keys, F.dayofweek(DATE)).orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    so_far = series.ordered(keys).rowsBetween(Window.unboundedPreceding, 0)
    planned = {"number_of_services": F.last("number_of_services", True).over(weekday)}
    planned |= {name: F.last(name, True).over(so_far) for name in ("revenue", "revenue_without_promotion", "price_mix_ratio")}
    return both.withColumns({name: F.when(F.col(DATE) > last, value).otherwise(F.col(name)) for name, value in planned.items()})


def forecast_with_trees(model: PipelineModel, rows: DataFrame, feature_names, keys=KEYS) -> DataFrame:
    """Predictions of a tree pipeline for the days of split 'future', one day after the other.

    Each prediction takes the place of sales in the lags and rolling mean of the
    days after it.  ``rows`` holds the history as well; all series are forecast in
    parallel with the fitted trees, whose size does not depend on the data.
    """
    ensemble = trees.from_spark(model.stages[-1])
    places = {name: list(feature_names).index(name) for name in RECENT_FEATURES if name in feature_names}
    table = _tree_inputs(model, rows).select(*keys, DATE, "split", F.col("passengers").cast("double").alias("passengers"), "inputs")

    def forecast(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values(DATE).reset_index(drop=True)
        known, predicted = days["passengers"].fillna(0).to_numpy(float).copy(), np.full(len(days), np.nan)
        for day in np.flatnonzero(days["split"] == "future"):
            inputs = np.array(days["inputs"][day], float)
            recent = {"lag_7": known[day - 7] if day >= 7 else 0.0, "lag_14": known[day - 14] if day >= 14 else 0.0,
                      "rolling6": known[max(day - 6, 0) : day].mean() if day else 0.0}
            for name, place in places.items():
                inputs[place] = recent[name]
            known[day] = predicted[day] = ensemble.predict(inputs[None])[0]
        out = days[days["split"] == "future"][[*keys, DATE, "split", "passengers"]]
        return out.assign(prediction=predicted[out.index])

    return forecasting.spread(table, *keys).groupBy(*keys).applyInPandas(forecast, f"{_key_schema(keys)}, {DATE} date, {SCORED_SCHEMA}")


def tree_contributions(model: PipelineModel, rows: DataFrame, feature_names, keys=KEYS) -> DataFrame:
    """Shapley values of every row's prediction by a tree pipeline, with each feature's mean absolute value.

    ``corridor`` stands for all corridor indicators.  A row's values and ``expected``
    add up to its ``prediction``.
    """
    ensemble = trees.from_spark(model.stages[-1])
    names, expected = [*feature_names, "corridor"], ensemble.expected()
    table = _tree_inputs(model, rows).select(*keys, DATE, "inputs")

    def explain(batches):
        for rows in batches:
            if len(rows):
                inputs = np.stack(rows["inputs"].to_numpy()).astype(float)
                groups = np.minimum(np.arange(inputs.shape[1]), len(names) - 1)
                amounts = np.zeros((len(rows), len(names)))
                found = ensemble.contributions(inputs, groups)
                amounts[:, : found.shape[1]] = found
                yield rows.drop(columns="inputs").assign(contributions=list(amounts), expected=expected, prediction=ensemble.predict(inputs))

    schema = f"{_key_schema(keys)}, {DATE} date, contributions array<double>, expected double, prediction double"
    long = table.mapInPandas(explain, schema).select(
        *keys, DATE, "expected", "prediction", F.posexplode("contributions").alias("_at", "contribution")
    )
    feature = F.element_at(F.array(*map(F.lit, names)), F.col("_at") + 1)
    return long.select(
        *keys, DATE, feature.alias("feature"), "contribution", "expected", "prediction",
        F.avg(F.abs("contribution")).over(Window.partitionBy(*keys, "_at")).alias("mean_abs_contribution"),
    )


def _tree_scores(rows: DataFrame, regressor, keys=KEYS) -> DataFrame:
    """Predictions of all known days, and of the days of split 'future' if there are any."""
    names = features.input_names(rows, keys)
    model = fit_tree_model(rows, regressor, names)
    known = model.transform(rows.filter(F.col("split") != "future"))
    return _scored(known, keys).unionByName(forecast_with_trees(model, rows, names, keys))


def random_forest_demand(daily: DataFrame, spark: SparkSession, keys=KEYS) -> DataFrame:
    return _tree_scores(tree_training_rows(daily, spark, keys), RandomForestRegressor(labelCol="label", **FOREST_PARAMS), keys)


def boosted_trees(preset: str) -> GBTRegressor:
    return GBTRegressor(labelCol="label", lossType="squared", seed=42, **BOOSTING_PRESETS[preset])


def _boosted_scores(rows: DataFrame, preset: str, keys=KEYS) -> DataFrame:
    model = fit_tree_model(rows, boosted_trees(preset))
    return _scored(model.transform(rows), keys).withColumn("preset", F.lit(preset))


def _boosted_scores_by_preset(rows: DataFrame, presets, keys=KEYS) -> list[DataFrame]:
    """Scores of ``rows``, which should be stored, under each preset.

    Boosting runs thousands of short jobs one after the other, so each gets no more
    tasks than its rows are worth, and the presets are fitted at the same time.
    """
    rows = rows.coalesce(max(1, math.ceil(rows.count() / BOOSTING_ROWS_PER_TASK)))
    fits = [inheritable_thread_target(rows.sparkSession)(lambda preset=preset: _boosted_scores(rows, preset, keys)) for preset in presets]
    with ThreadPool(len(fits)) as pool:
        return pool.map(lambda fit: fit(), fits)


def boosted_tree_demand(daily: DataFrame, spark: SparkSession, preset: str = "final", keys=KEYS) -> DataFrame:
    return _tree_scores(tree_training_rows(daily, spark, keys), boosted_trees(preset), keys).withColumn("preset", F.lit(preset))


def tree_importances(model: PipelineModel, feature_names) -> list[tuple[str, float]]:
    """Gain importances of a fitted tree pipeline, one per input feature (corridor indicators excluded)."""
    names = list(feature_names)
    imp = model.stages[-1].featureImportances.toArray()
    return [(n, float(imp[i])) for i, n in enumerate(names)]


def tree_feature_ranking(daily: DataFrame, spark: SparkSession, preset: str = "final") -> DataFrame:
    """Tree features ranked by the gain importance of a boosted model fitted on all corridors."""
    rows = tree_training_rows(daily, spark)
    model = fit_tree_model(rows, boosted_trees(preset))
    ranked = sorted(tree_importances(model, features.input_names(rows)), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame(
        [(name, weight, i + 1, "boosted_trees") for i, (name, weight) in enumerate(ranked)],
        "feature string, weight double, rank int, model string",
    )


def daily_pipeline(e: float = series.DEFAULT_ELASTICITY) -> tuple[Pipeline, list[str]]:
    """A pipeline from rows of the daily series to passengers at actual prices, and its inputs.

    The feature steps are SQL stages, so they are stored and loaded with the
    model: demand is learned at standard prices and restored to each day's own.
    """
    weekdays = {f"weekday_{day}": f"if(weekday({DATE}) = {day}, coalesce(number_of_services, 0), 0)" for day in range(1, 7)}
    waves = {
        f"{wave}_{k}": f"{wave}(2 * pi() * {k} * dayofyear({DATE}) / 365.25)" for k in range(1, 4) for wave in ("sin", "cos")
    }
    inputs = {"services": "coalesce(number_of_services, 0)", "trend": f"datediff({DATE}, date'2000-01-01')", **weekdays, **waves}
    ratio = "try_divide(double(revenue), double(revenue_without_promotion))"
    columns = ", ".join(f"double({value}) AS {name}" for name, value in inputs.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {ratio} AS price_ratio, {columns} FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, passengers * pow(price_ratio, {-e}) AS label FROM __THIS__ WHERE price_ratio > 0"),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
        LinearRegression(labelCol="label", predictionCol="at_standard_prices"),
        SQLTransformer(statement=f"SELECT *, at_standard_prices * pow(price_ratio, {e}) AS prediction FROM __THIS__"),
    ]), list(inputs)


def save_model(model: PipelineModel, path: str, feature_names) -> None:
    """Store a fitted pipeline together with its ordered feature list."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(list(feature_names)),)], "features string").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(path, "features"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(os.path.join(path, "pipeline"))
    names = json.loads(spark.read.parquet(os.path.join(path, "features")).first()[0])
    return model, names


# --------------------------------------------------------------------------
# Recursive models per series (numpy kernels)
# --------------------------------------------------------------------------


def box_cox(y: np.ndarray, lam: float) -> np.ndarray:
    return np.log(y) if lam == 0 else (np.power(y, lam) - 1) / lam


def inverse_box_cox(z: np.ndarray, lam: float) -> np.ndarray:
    return np.exp(z) if lam == 0 else np.power(np.maximum(lam * z + 1, 0), 1 / lam)


def _future_dates(last, horizon: int) -> list:
    return [last + pd.Timedelta(days=h) for h in range(1, horizon + 1)]


def holt_winters_forecast(daily: DataFrame, period: int = HOLT_WINTERS_PERIOD, horizon: int = DEFAULT_HORIZON,
                          keys=KEYS, seasonal: str = "add", box_cox_lambda: float | None = None) -> DataFrame:
    """Fitted values for every day and ``horizon`` forecasts after the last day, per series.

    The weights (alpha, beta, gamma, phi) minimise the squared error of the
    one-day forecasts.  A series shorter than two seasons is smoothed with a
    weekly season, a very short one without any; ``period`` tells which.  A day
    with trains but no ticket had no passengers, so NULL days count as 0.
    ``seasonal`` is 'add' or 'mul'; with ``box_cox_lambda`` the model is fitted
    on the Box-Cox transformed series (values shifted to be positive) and its
    output transformed back.
    """
    x = daily.select(*keys, DATE, F.coalesce(F.col("passengers"), F.lit(0)).cast("double").alias("y"))
    columns = [*keys, DATE, "part", "passengers", "value", "alpha", "beta", "gamma", "phi", "period"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        y = pdf["y"].to_numpy(float)
        state, fitted = smoothing.fit_smoothing(y if box_cox_lambda is None else box_cox(y + 1.0, box_cox_lambda), period, seasonal == "mul")
        values = np.concatenate([fitted, smoothing.forecast_smoothing(state, horizon)])
        if box_cox_lambda is not None:
            values = inverse_box_cox(values, box_cox_lambda) - 1.0
        dates = pd.to_datetime(pdf[DATE])
        out = pd.DataFrame({
            DATE: [*dates.dt.date, *(day.date() for day in _future_dates(dates.iloc[-1], horizon))],
            "part": ["fitted"] * len(y) + ["forecast"] * horizon,
            "passengers": np.concatenate([y, np.full(horizon, np.nan)]),
            "value": values,
        })
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["alpha"], out["beta"], out["gamma"], out["phi"] = state["smoothing"]
        out["period"] = len(state["season"])
        return out[columns]

    schema = (f"{_key_schema(keys)}, {DATE} date, part string, passengers double, value double, "
              "alpha double, beta double, gamma double, phi double, period int")
    return forecasting.spread(x, *keys).groupBy(*keys).applyInPandas(fit, schema)


def price_corrected_forecast(hw: DataFrame, daily: DataFrame, keys=KEYS) -> DataFrame:
    """Correct smoothing output by regressing ln(actual / fitted) on the price ratio per series.

    Forecast days take the series' last known price ratio.
    """
    ratios = with_ratios(daily).select(*keys, DATE, "price_ratio")
    rows = evaluation.join_null_safe(hw, ratios, [*keys, DATE], "left")
    last_ratio = ratios.filter(F.col("price_ratio").isNotNull()).groupBy(*keys).agg(
        F.max_by("price_ratio", DATE).alias("_last_ratio"))
    rows = evaluation.join_null_safe(rows, last_ratio, list(keys), "left").withColumn(
        "ratio", F.coalesce("price_ratio", "_last_ratio"))
    fit_rows = rows.filter((F.col("part") == "fitted") & (F.col("passengers") > 0) & (F.col("value") > 0)
                           & F.col("price_ratio").isNotNull())
    coef = fit_rows.groupBy(*keys).agg(
        F.regr_slope(F.log(F.col("passengers") / F.col("value")), "price_ratio").alias("_b"),
        F.regr_intercept(F.log(F.col("passengers") / F.col("value")), "price_ratio").alias("_a"),
    )
    out = evaluation.join_null_safe(rows, coef, list(keys), "left")
    factor = F.exp(F.coalesce("_a", F.lit(0.0)) + F.coalesce("_b", F.lit(0.0)) * F.col("ratio"))
    return out.select(*keys, DATE, "part", "passengers", "value", (F.col("value") * factor).alias("corrected"))


# --------------------------------------------------------------------------
# Hierarchies and model comparison
# --------------------------------------------------------------------------


CALENDAR_FEATURES = [f"wd_{d}" for d in range(1, 7)] + [f"{f}_{k}" for k in range(1, 6) for f in ("sin", "cos")] + ["trend"]


def calendar_rows(df: DataFrame, keys) -> DataFrame:
    """Trend, weekday indicators (Monday base) and yearly Fourier terms per series day."""
    out = series.with_fourier(df, 5, keys).withColumn("_wd", ((F.dayofweek(DATE) + 5) % 7).cast("int"))
    return out.withColumns({f"wd_{d}": (F.col("_wd") == d).cast("int") for d in range(1, 7)})


def hierarchical_forecast(segments: DataFrame, keys=KEYS) -> DataFrame:
    """One calendar regression per (series, hierarchy, segment); totals are sums of segment forecasts.

    ``segments`` has keys, date, hierarchy, segment and passengers.
    """
    seg_keys = [*keys, "hierarchy", "segment"]
    rows = series.with_split(calendar_rows(segments, seg_keys), seg_keys)
    coef = fit_linear_per_series(rows, CALENDAR_FEATURES, "passengers", seg_keys)
    scored = score_linear(rows, coef, CALENDAR_FEATURES, seg_keys).select(
        *seg_keys, DATE, "split", F.col("passengers").cast("double").alias("passengers"), "prediction")
    totals = scored.groupBy(*keys, "hierarchy", DATE, "split").agg(
        F.sum("passengers").alias("passengers"), F.sum("prediction").alias("prediction")
    ).withColumn("segment", F.lit("total"))
    return scored.unionByName(totals.select(*scored.columns))


RIDGE_PRESETS = {"ols": 0.0, "ridge_1": 1.0, "ridge_10": 10.0}


def model_comparison(daily: DataFrame, spark: SparkSession, keys=KEYS, tree_presets=tuple(BOOSTING_PRESETS)) -> DataFrame:
    """Score each feature set x preset on the chronological hold-out; flag the best R2 per series.

    Linear feature sets (calendar, linear) run with three ridge presets;
    ``tree_presets`` are pooled boosted-tree models on the tree features, scored
    on the same hold-out.
    """
    linear = series.with_split(features.linear_feature_matrix(daily, spark, keys), keys)
    linear_names = features.input_names(linear, keys)
    cal = series.with_split(calendar_rows(daily, keys), keys)
    sets = {"calendar": (cal, CALENDAR_FEATURES), "linear": (linear, linear_names)}
    results = []
    for set_name, (rows, names) in sets.items():
        for preset, lam in RIDGE_PRESETS.items():
            coef = fit_linear_per_series(rows, names, "passengers", keys, ridge=lam)
            scored = score_linear(rows, coef, names, keys).filter(F.col("split") == "test")
            m = scored.groupBy(*keys).agg(*evaluation.error_metrics(F.col("passengers"), F.col("prediction")))
            results.append(m.select(*keys, F.lit(set_name).alias("feature_set"), F.lit(preset).alias("preset"),
                                    "mae", "rmse", "r2"))
    by_preset = []
    if tree_presets:
        by_preset = _boosted_scores_by_preset(stored(tree_training_rows(daily, spark, keys), "tree-rows"), tree_presets, keys)
    for preset, scored in zip(tree_presets, by_preset):
        m = scored.filter(F.col("split") == "test").groupBy(*keys).agg(*evaluation.error_metrics(F.col("passengers"), F.col("prediction")))
        results.append(m.select(*keys, F.lit("tree").alias("feature_set"), F.lit(preset).alias("preset"),
                                "mae", "rmse", "r2"))
    all_metrics = results[0]
    for r in results[1:]:
        all_metrics = all_metrics.unionByName(r)
    w = Window.partitionBy(*keys).orderBy(F.col("r2").desc_nulls_last(), "feature_set", "preset")
    return all_metrics.withColumn("best", F.row_number().over(w) == 1)
