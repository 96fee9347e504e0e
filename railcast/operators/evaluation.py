"""Forecast tables and error metrics.

Metrics are native aggregates per (series, model): one pass of partial sums,
no per-group Python.  The baseline forecaster here is the seasonal-naive
model 'naive_7' (the value seven rows earlier), which every richer model in
``operators.models`` is compared against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.operators import series
from railcast.operators.demand import DAILY_CTE_SQL, with_ratios

DATE = series.DATE
KEYS = series.KEYS
DEFAULT_CUTOFF = dt.date(2024, 10, 1)
DEFAULT_HORIZON_DAYS = 14
NAIVE_MODEL = "naive_7"
SELECTED_MODELS = ("actual", "naive_7", "naive_364")


def naive_forecast(daily: DataFrame, lag: int = 7, keys=KEYS, model: str | None = None) -> DataFrame:
    """Seasonal-naive predictions for every series day: (keys, date, model, value)."""
    w = series.ordered(keys)
    return daily.select(
        *keys,
        F.col(DATE).alias("date"),
        F.lit(model or f"naive_{lag}").alias("model"),
        F.lag(F.col("passengers").cast("double"), lag).over(w).alias("value"),
    )


def forecast_table(daily: DataFrame, predictions: DataFrame, cutoff=DEFAULT_CUTOFF,
                   days: int = DEFAULT_HORIZON_DAYS, show_past: bool = False, keys=KEYS) -> DataFrame:
    """Actuals up to the cut-off stacked with predictions up to cut-off + days."""
    if not 1 <= days <= 200:
        raise ValueError("days must be between 1 and 200")
    cut = F.lit(cutoff).cast("date")
    actual = daily.filter(F.col(DATE) <= cut).select(
        *keys, F.col(DATE).alias("date"), F.lit("actual").alias("model"),
        F.col("passengers").cast("double").alias("value"),
    )
    horizon = F.col("date") <= F.date_add(cut, days)
    keep = horizon if show_past else (F.col("date") > cut) & horizon
    return actual.unionByName(predictions.filter(keep))


def join_null_safe(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other (a NULL corridor is its own series)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def residual_table(daily: DataFrame, predictions: DataFrame, keys=KEYS) -> DataFrame:
    actual = daily.select(*keys, F.col(DATE).alias("date"), F.col("passengers").cast("double").alias("passengers"))
    joined = join_null_safe(predictions, actual, [*keys, "date"], "left")
    return joined.select(
        *keys, "date", "model", "passengers", "value", (F.col("value") - F.col("passengers")).alias("residuals")
    )


def error_metrics(actual: Column, pred: Column) -> list[Column]:
    """Unrounded MAE, MSE, RMSE and R2 over rows where both values are present."""
    ok = actual.isNotNull() & pred.isNotNull()
    a = F.when(ok, actual.cast("double"))
    p = F.when(ok, pred.cast("double"))
    err = p - a
    mse = F.avg(err * err)
    sst = F.var_pop(a) * F.count(a)
    return [
        F.avg(F.abs(err)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.sum(err * err) / sst).alias("r2"),
    ]


def scored_naive(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Daily rows with their chronological split and the naive_7 prediction."""
    w = series.ordered(keys)
    return series.with_split(daily, keys).withColumn(
        "prediction", F.lag(F.col("passengers").cast("double"), 7).over(w)
    ).withColumn("model", F.lit(NAIVE_MODEL))


def forecast_metrics(scored: DataFrame, keys=KEYS) -> DataFrame:
    """MAE and MSE to 2 places, RMSE from the unrounded MSE to 2, R2 to 3, per series and model."""
    test = scored.filter(F.col("split") == "test")
    m = test.groupBy(*keys, "model").agg(*error_metrics(F.col("passengers"), F.col("prediction")))
    return m.select(
        *keys, "model",
        F.round("mae", 2).alias("mae"), F.round("mse", 2).alias("mse"),
        F.round("rmse", 2).alias("rmse"), F.round("r2", 3).alias("r2"),
    )


def r2_at_prices(daily: DataFrame, e: float = series.DEFAULT_ELASTICITY, keys=KEYS) -> DataFrame:
    """R2 of the naive forecast of price-adjusted demand after restoring both sides to actual prices."""
    w = series.ordered(keys)
    base = series.with_split(with_ratios(daily), keys).withColumn(
        "adjusted", series.price_adjust(F.col("passengers"), F.col("price_ratio"), e)
    ).withColumn("pred_adj", F.lag("adjusted", 7).over(w))
    restore = F.pow(F.col("price_ratio"), F.lit(e))
    test = base.filter(F.col("split") == "test").select(
        *keys, (F.col("adjusted") * restore).alias("a"), (F.col("pred_adj") * restore).alias("p")
    )
    m = test.groupBy(*keys).agg(*error_metrics(F.col("a"), F.col("p")))
    return m.select(*keys, "r2")


def overfit_report(scored: DataFrame, keys=KEYS) -> DataFrame:
    parts = scored.groupBy(*keys, "model", "split").agg(*error_metrics(F.col("passengers"), F.col("prediction")))
    train = parts.filter(F.col("split") == "train").select(
        *keys, "model", F.col("rmse").alias("train_rmse"), F.col("r2").alias("train_r2"))
    test = parts.filter(F.col("split") == "test").select(
        *keys, "model", F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"))
    out = join_null_safe(train, test, [*keys, "model"], "full_outer")
    return out.select(
        *keys, "model", "train_rmse", "test_rmse", "train_r2", "test_r2",
        (F.col("train_r2") - F.col("test_r2")).alias("r2_gap"),
    )


def hierarchy_metrics(segments_daily: DataFrame, first_n: int | None = None, keys=KEYS) -> DataFrame:
    """Metrics per segment and for the summed total of the segment forecasts.

    ``segments_daily`` has keys, date, residents and non_residents columns.
    """
    w = series.ordered(keys)
    base = series.with_split(segments_daily, keys)
    base = base.withColumns(
        {
            "p_res": F.lag("residents", 7).over(w).cast("double"),
            "p_non": F.lag("non_residents", 7).over(w).cast("double"),
        }
    )
    test = base.filter(F.col("split") == "test")
    if first_n is not None:
        test = test.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") <= first_n)
    long = test.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("residents").alias("segment"), F.col("residents").cast("double").alias("a"),
                         F.col("p_res").alias("p")),
                F.struct(F.lit("non_residents").alias("segment"), F.col("non_residents").cast("double").alias("a"),
                         F.col("p_non").alias("p")),
                F.struct(F.lit("total").alias("segment"),
                         (F.col("residents") + F.col("non_residents")).cast("double").alias("a"),
                         (F.col("p_res") + F.col("p_non")).alias("p")),
            )
        ),
    )
    m = long.groupBy(*keys, "segment").agg(*error_metrics(F.col("a"), F.col("p")))
    return m.select(*keys, "segment", "mae", "rmse", "r2")


def top_residuals(residuals: DataFrame, k: int = 30, keys=KEYS) -> DataFrame:
    """The k largest absolute residuals per series and model; ties go to the earlier date."""
    w = Window.partitionBy(*keys, "model").orderBy(F.abs("residuals").desc(), F.col("date").asc())
    ranked = residuals.filter(F.col("residuals").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        *keys, "model", F.col("rank").cast("int").alias("rank"), "date", "passengers", "value", "residuals"
    )


def horizon_rows(predictions: DataFrame, cutoff=DEFAULT_CUTOFF, n: int = DEFAULT_HORIZON_DAYS, keys=KEYS) -> DataFrame:
    if not 1 <= n <= 200:
        raise ValueError("n must be between 1 and 200")
    w = Window.partitionBy(*keys, "model").orderBy("date")
    after = predictions.filter(F.col("date") > F.lit(cutoff).cast("date"))
    return after.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") <= n).select(*keys, "date", "model", "value")


def missing_models(table: DataFrame, selected=SELECTED_MODELS, keys=KEYS) -> DataFrame:
    """Selected models with no row left in a forecast table, per series."""
    series_keys = table.select(*keys).distinct()
    wanted = series_keys.withColumn("model", F.explode(F.array(*[F.lit(m) for m in selected])))
    present = table.select(*keys, "model").distinct()
    return wanted.subtract(present)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, default parameters.
# --------------------------------------------------------------------------

def _daily_sql(body: str) -> str:
    return "WITH " + DAILY_CTE_SQL + body


_SCORED_SQL = """,
scored AS (
    SELECT corridor_name, train_departure_date_short AS date, CAST(passengers AS DOUBLE) AS a,
           CAST(lag(passengers, 7) OVER w AS DOUBLE) AS p,
           CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY corridor_name))
                THEN 'train' ELSE 'test' END AS split
    FROM daily WINDOW w AS (PARTITION BY corridor_name ORDER BY train_departure_date_short)
),
pairs AS (SELECT * FROM scored WHERE a IS NOT NULL AND p IS NOT NULL)"""

_METRICS_SQL = """avg(abs(p - a)) AS mae, avg((p - a) * (p - a)) AS mse, sqrt(avg((p - a) * (p - a))) AS rmse,
       CASE WHEN var_pop(a) > 0 THEN 1 - sum((p - a) * (p - a)) / (var_pop(a) * count(*)) END AS r2"""

FORECAST_METRICS_SQL = _daily_sql(_SCORED_SQL + f"""
SELECT corridor_name, 'naive_7' AS model, round(mae, 2) AS mae, round(mse, 2) AS mse, round(rmse, 2) AS rmse,
       round(r2, 3) AS r2
FROM (SELECT corridor_name, {_METRICS_SQL} FROM pairs WHERE split = 'test' GROUP BY 1)""")

OVERFIT_REPORT_SQL = _daily_sql(_SCORED_SQL + f""",
m AS (SELECT corridor_name, split, {_METRICS_SQL} FROM pairs GROUP BY 1, 2)
SELECT tr.corridor_name, 'naive_7' AS model, tr.rmse AS train_rmse, te.rmse AS test_rmse, tr.r2 AS train_r2,
       te.r2 AS test_r2, tr.r2 - te.r2 AS r2_gap
FROM m tr JOIN m te ON tr.corridor_name IS NOT DISTINCT FROM te.corridor_name
WHERE tr.split = 'train' AND te.split = 'test'""")

_PREDICTIONS_SQL = """,
preds AS (
    SELECT corridor_name, train_departure_date_short AS date, 'naive_7' AS model,
           CAST(passengers AS DOUBLE) AS passengers, CAST(lag(passengers, 7) OVER w AS DOUBLE) AS value
    FROM daily WINDOW w AS (PARTITION BY corridor_name ORDER BY train_departure_date_short)
)"""

FORECAST_TABLE_SQL = _daily_sql(_PREDICTIONS_SQL + """
SELECT corridor_name, date, 'actual' AS model, passengers AS value FROM preds WHERE date <= DATE '2024-10-01'
UNION ALL
SELECT corridor_name, date, model, value FROM preds
WHERE date > DATE '2024-10-01' AND date <= DATE '2024-10-15'""")

RESIDUAL_TABLE_SQL = _daily_sql(_PREDICTIONS_SQL + """
SELECT corridor_name, date, model, passengers, value, value - passengers AS residuals FROM preds""")

TOP_RESIDUALS_SQL = _daily_sql(_PREDICTIONS_SQL + """
SELECT corridor_name, model, CAST(rk AS INTEGER) AS rank, date, passengers, value, residuals FROM (
    SELECT *, value - passengers AS residuals,
           row_number() OVER (PARTITION BY corridor_name, model ORDER BY abs(value - passengers) DESC, date) AS rk
    FROM preds WHERE value - passengers IS NOT NULL)
WHERE rk <= 30""")

HORIZON_ROWS_SQL = _daily_sql(_PREDICTIONS_SQL + """
SELECT corridor_name, date, model, value FROM (
    SELECT *, row_number() OVER (PARTITION BY corridor_name, model ORDER BY date) AS rk
    FROM preds WHERE date > DATE '2024-10-01')
WHERE rk <= 14""")

MISSING_MODELS_SQL = _daily_sql(_PREDICTIONS_SQL + """,
ft AS (
    SELECT corridor_name, 'actual' AS model FROM preds WHERE date <= DATE '2024-10-01'
    UNION ALL SELECT corridor_name, model FROM preds WHERE date > DATE '2024-10-01' AND date <= DATE '2024-10-15'
)
SELECT DISTINCT s.corridor_name, m.model
FROM (SELECT DISTINCT corridor_name FROM ft) s CROSS JOIN (VALUES ('actual'), ('naive_7'), ('naive_364')) m(model)
WHERE NOT EXISTS (SELECT 1 FROM ft WHERE ft.corridor_name IS NOT DISTINCT FROM s.corridor_name AND ft.model = m.model)""")

R2_AT_PRICES_SQL = _daily_sql(""",
adj AS (
    SELECT d.corridor_name, d.train_departure_date_short, r.price_ratio,
           d.passengers * pow(r.price_ratio, 0.7661) AS adjusted,
           CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY d.corridor_name))
                THEN 'train' ELSE 'test' END AS split
    FROM daily d JOIN ratios r ON r.corridor_name IS NOT DISTINCT FROM d.corridor_name
     AND r.train_departure_date_short = d.train_departure_date_short
    WINDOW w AS (PARTITION BY d.corridor_name ORDER BY d.train_departure_date_short)
),
lagged AS (
    SELECT *, lag(adjusted, 7) OVER (PARTITION BY corridor_name ORDER BY train_departure_date_short) AS pred_adj FROM adj
),
pairs AS (
    SELECT corridor_name, adjusted * pow(price_ratio, -0.7661) AS a, pred_adj * pow(price_ratio, -0.7661) AS p
    FROM lagged WHERE split = 'test'
),
ok AS (SELECT * FROM pairs WHERE a IS NOT NULL AND p IS NOT NULL)
SELECT s.corridor_name,
       (SELECT CASE WHEN var_pop(a) > 0 THEN 1 - sum((p - a) * (p - a)) / (var_pop(a) * count(*)) END
        FROM ok WHERE ok.corridor_name IS NOT DISTINCT FROM s.corridor_name) AS r2
FROM (SELECT DISTINCT corridor_name FROM pairs) s""")

HIERARCHY_METRICS_SQL = _daily_sql(""",
seg AS (
    SELECT corridor_name, train_departure_date_short,
           CAST(passengers - coalesce(non_residents, 0) AS DOUBLE) AS res, CAST(non_residents AS DOUBLE) AS non,
           CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY corridor_name))
                THEN 'train' ELSE 'test' END AS split,
           CAST(lag(passengers - coalesce(non_residents, 0), 7) OVER w AS DOUBLE) AS p_res,
           CAST(lag(non_residents, 7) OVER w AS DOUBLE) AS p_non
    FROM daily WINDOW w AS (PARTITION BY corridor_name ORDER BY train_departure_date_short)
),
long AS (
    SELECT corridor_name, 'residents' AS segment, res AS a, p_res AS p FROM seg WHERE split = 'test'
    UNION ALL SELECT corridor_name, 'non_residents', non, p_non FROM seg WHERE split = 'test'
    UNION ALL SELECT corridor_name, 'total', res + non, p_res + p_non FROM seg WHERE split = 'test'
),
ok AS (SELECT * FROM long WHERE a IS NOT NULL AND p IS NOT NULL)
SELECT s.corridor_name, s.segment, m.mae, m.rmse, m.r2
FROM (SELECT DISTINCT corridor_name, segment FROM long) s
LEFT JOIN (SELECT corridor_name, segment, avg(abs(p - a)) AS mae, sqrt(avg((p - a) * (p - a))) AS rmse,
                  CASE WHEN var_pop(a) > 0 THEN 1 - sum((p - a) * (p - a)) / (var_pop(a) * count(*)) END AS r2
           FROM ok GROUP BY 1, 2) m
  ON m.corridor_name IS NOT DISTINCT FROM s.corridor_name AND m.segment = s.segment""")
