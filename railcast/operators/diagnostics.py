"""Time-series diagnostics for every corridor series in one job.

Moment-based statistics (autocorrelation, periodogram, residual tests,
elasticity) are Spark aggregates over the daily rows.  Statistics that need a
recursive or iterative fit (partial autocorrelation, Dickey-Fuller, STL,
ARMA order search) run as small numpy kernels inside ``applyInPandas``: Spark
shuffles the daily rows by series and each task fits one series, which is
bounded by the number of days (hundreds of rows), never by ticket volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.operators import series
from railcast.operators.demand import DAILY_CTE_SQL, with_ratios

DATE = series.DATE
KEYS = series.KEYS
DEFAULT_MAX_LAG = 60
PERIODOGRAM_MAX_PERIOD = 370


def _indexed(daily: DataFrame, col: str = "passengers", keys=KEYS) -> DataFrame:
    """Non-NULL values of each series with their position t = 1..n and the centred value."""
    x = daily.filter(F.col(col).isNotNull()).select(*keys, DATE, F.col(col).cast("double").alias("x"))
    whole = Window.partitionBy(*keys)
    return x.withColumn("t", F.row_number().over(series.ordered(keys))).withColumn(
        "c", F.col("x") - F.avg("x").over(whole)
    ).withColumn("n", F.count(F.lit(1)).over(whole))


def autocorrelation(daily: DataFrame, col: str = "passengers", max_lag: int = DEFAULT_MAX_LAG, keys=KEYS) -> DataFrame:
    """acf(k) = sum (x_t - m)(x_{t+k} - m) / sum (x_t - m)^2 for k = 1..max_lag, k < n.

    All lags come from one ordered window pass (``lag`` columns), then one
    aggregate; no self-join.
    """
    x = _indexed(daily, col, keys)
    part = ", ".join(f"`{k}`" for k in keys)
    lags = range(1, max_lag + 1)
    lagged = x.select(
        *keys, "c", "n",
        *[F.expr(f"lag(c, {k}) OVER (PARTITION BY {part} ORDER BY t) AS _l{k}") for k in lags],
    )
    sums = lagged.groupBy(*keys).agg(
        F.expr("sum(c * c) AS _den"), F.expr("max(n) AS _n"),
        *[F.expr(f"sum(c * _l{k}) AS _s{k}") for k in lags],
    )
    unpivot = "inline(array(" + ", ".join(f"named_struct('lag', {k}, '_s', _s{k})" for k in lags) + "))"
    long = sums.select(*keys, "_den", "_n", F.expr(unpivot))
    return long.filter(F.col("lag") < F.col("_n")).select(
        *keys, F.col("lag").cast("int").alias("lag"),
        F.expr("CASE WHEN _den <> 0 THEN _s / _den END AS acf"),
    )


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r_1..r_K."""
    k_max = len(acf)
    pacf = np.full(k_max, np.nan)
    phi = np.zeros(k_max + 1)
    prev = np.zeros(k_max + 1)
    v = 1.0
    for k in range(1, k_max + 1):
        r = acf[k - 1]
        if not np.isfinite(r) or v <= 0:
            break
        num = r - sum(prev[j] * acf[k - j - 1] for j in range(1, k))
        a = num / v
        phi[:] = prev
        phi[k] = a
        for j in range(1, k):
            phi[j] = prev[j] - a * prev[k - j]
        v = v * (1 - a * a)
        pacf[k - 1] = a
        prev = phi.copy()
    return pacf


def partial_autocorrelation(daily: DataFrame, col: str = "passengers", max_lag: int = DEFAULT_MAX_LAG, keys=KEYS) -> DataFrame:
    acf = autocorrelation(daily, col, max_lag, keys)
    key_schema = ", ".join(f"{k} string" for k in keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        pacf = _durbin_levinson(pdf["acf"].astype(float).to_numpy())
        out = pdf[list(keys) + ["lag"]].copy()
        out["pacf"] = pacf
        return out

    return acf.groupBy(*keys).applyInPandas(fit, f"{key_schema}, lag int, pacf double")


def periodogram(daily: DataFrame, col: str = "passengers", max_period: float = PERIODOGRAM_MAX_PERIOD, keys=KEYS) -> DataFrame:
    """Power |sum_t x_t e^{-2 pi i j t / n}|^2 / n of the centred series at periods n / j <= max_period."""
    x = _indexed(daily, col, keys).withColumn("t0", F.col("t") - 1)
    lo = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(float(max_period))).cast("int"))
    hi = F.floor(F.col("n") / 2).cast("int")
    freq = x.filter(hi >= lo).select(*keys, "n", "t0", "c", F.explode(F.sequence(lo, hi)).alias("j"))
    angle = F.lit(2 * math.pi) * F.col("j") * F.col("t0") / F.col("n")
    sums = freq.groupBy(*keys, "j").agg(
        F.sum(F.col("c") * F.cos(angle)).alias("re"),
        F.sum(F.col("c") * F.sin(angle)).alias("im"),
        F.max("n").alias("n"),
    )
    return sums.select(
        *keys,
        (F.col("n") / F.col("j")).cast("double").alias("period"),
        ((F.col("re") * F.col("re") + F.col("im") * F.col("im")) / F.col("n")).alias("power"),
    ).filter(F.col("period") <= max_period)


def residual_diagnostics(residuals: DataFrame, keys=KEYS, min_n: int = 6) -> DataFrame:
    """Ljung-Box (lag 1), heteroskedasticity ratio, skew, kurtosis and Jarque-Bera per series and model."""
    e = residuals.filter(F.col("residuals").isNotNull()).select(*keys, "model", "date", F.col("residuals").alias("e"))
    grp = [*keys, "model"]
    w = Window.partitionBy(*grp).orderBy("date")
    whole = Window.partitionBy(*grp)
    e = (
        e.withColumn("t", F.row_number().over(w))
        .withColumn("n", F.count(F.lit(1)).over(whole))
        .withColumn("c", F.col("e") - F.avg("e").over(whole))
        .withColumn("c_prev", F.lag("c", 1).over(w))
    )
    third = F.floor(F.col("n") / 3)
    agg = e.groupBy(*grp).agg(
        F.max("n").alias("n"),
        F.sum(F.col("c") * F.col("c")).alias("s2"),
        F.sum(F.col("c") * F.col("c_prev")).alias("s1"),
        F.avg(F.pow("c", 2)).alias("m2"),
        F.avg(F.pow("c", 3)).alias("m3"),
        F.avg(F.pow("c", 4)).alias("m4"),
        F.sum(F.when(F.col("t") > F.col("n") - third, F.col("e") * F.col("e"))).alias("last"),
        F.sum(F.when(F.col("t") <= third, F.col("e") * F.col("e"))).alias("first"),
    ).filter(F.col("n") >= min_n)
    r1 = F.when(F.col("s2") != 0, F.col("s1") / F.col("s2"))
    skew = F.when(F.col("m2") != 0, F.col("m3") / F.pow("m2", 1.5))
    kurt = F.when(F.col("m2") != 0, F.col("m4") / F.pow("m2", 2))
    out = agg.select(
        *grp, F.col("n").cast("long").alias("n"),
        (F.col("n") * (F.col("n") + 2) * r1 * r1 / (F.col("n") - 1)).alias("lb_q"),
        F.when(F.col("first") != 0, F.col("last") / F.col("first")).alias("het_h"),
        skew.alias("skew"), kurt.alias("kurtosis"),
    )
    return out.withColumn(
        "jb", F.col("n") / 6 * (F.pow("skew", 2) + F.pow(F.col("kurtosis") - 3, 2) / 4)
    )


def price_elasticity(daily: DataFrame, keys=KEYS, min_days: int = 3) -> DataFrame:
    """Log-log least squares of passengers on the price ratio, per series."""
    d = with_ratios(daily).filter((F.col("passengers") > 0) & (F.col("price_ratio") > 0)).select(
        *keys, F.log(F.col("passengers").cast("double")).alias("y"), F.log("price_ratio").alias("x")
    )
    agg = d.groupBy(*keys).agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") >= min_days)
    sse = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    stderr = F.when((F.col("sxx") > 0) & (F.col("n") > 2), F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx")))
    return agg.select(
        *keys,
        F.when(F.col("sxx") > 0, F.col("slope")).alias("elasticity"),
        F.when(F.col("sxx") > 0, F.col("intercept")).alias("intercept"),
        "r2", stderr.alias("std_error"), F.col("n").cast("long").alias("n"),
    )


# --------------------------------------------------------------------------
# Per-series kernels (numpy), run through applyInPandas
# --------------------------------------------------------------------------


def _ols(X: np.ndarray, y: np.ndarray):
    """Least squares with a minimum-norm solve (collinear columns allowed)."""
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def _adf(x: np.ndarray, max_lag: int | None = None):
    """Augmented Dickey-Fuller t-statistic with a constant; lag chosen by AIC."""
    n = len(x)
    if max_lag is None:
        max_lag = int(math.ceil(12 * (n / 100.0) ** 0.25))
    dx = np.diff(x)
    best = None
    for p in range(0, max_lag + 1):
        m = len(dx) - max_lag
        if m <= p + 3:
            break
        y = dx[max_lag:]
        cols = [np.ones(m), x[max_lag:-1]]
        for j in range(1, p + 1):
            cols.append(dx[max_lag - j:-j])
        X = np.column_stack(cols)
        beta, resid = _ols(X, y)
        sse = float(resid @ resid)
        aic = m * math.log(sse / m) + 2 * X.shape[1] if sse > 0 else -np.inf
        if best is None or aic < best[0]:
            dof = m - X.shape[1]
            s2 = sse / dof if dof > 0 else np.nan
            cov = s2 * np.linalg.pinv(X.T @ X)
            se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else np.nan
            best = (aic, p, beta[1] / se if se and np.isfinite(se) else np.nan, m)
    if best is None:
        return np.nan, None, 0
    return best[2], best[1], best[3]


def _adf_critical(n: int):
    """MacKinnon (2010) response-surface critical values, constant only (1%, 5%, 10%)."""
    surfaces = ((-3.43035, -6.5393, -16.786, -79.433), (-2.86154, -2.8903, -4.234, -40.040),
                (-2.56677, -1.5384, -2.809, 0.0))
    return [b0 + b1 / n + b2 / n ** 2 + b3 / n ** 3 for b0, b1, b2, b3 in surfaces]


def stationarity_test(daily: DataFrame, col: str = "passengers", keys=KEYS) -> DataFrame:
    """ADF statistic, chosen lag and critical values per series, on levels and first differences."""
    x = daily.filter(F.col(col).isNotNull()).select(*keys, DATE, F.col(col).cast("double").alias("x"))
    key_schema = ", ".join(f"{k} string" for k in keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        values = pdf["x"].to_numpy(float)
        rows = []
        for name, s in (("level", values), ("difference", np.diff(values))):
            stat, lag, nobs = _adf(s) if len(s) > 10 else (np.nan, None, 0)
            crit = _adf_critical(max(nobs, 1))
            rows.append({**{k: pdf[k].iloc[0] for k in keys}, "series": name, "adf_stat": stat,
                         "used_lag": lag, "n_obs": nobs, "crit_1pct": crit[0], "crit_5pct": crit[1],
                         "crit_10pct": crit[2]})
        return pd.DataFrame(rows)

    schema = (f"{key_schema}, series string, adf_stat double, used_lag int, n_obs int, "
              "crit_1pct double, crit_5pct double, crit_10pct double")
    return x.groupBy(*keys).applyInPandas(fit, schema)


def _loess(y: np.ndarray, q: int, positions: np.ndarray | None = None, at: np.ndarray | None = None,
           weights: np.ndarray | None = None) -> np.ndarray:
    """Local-linear loess with tricube weights over the q nearest points."""
    n = len(y)
    xs = np.arange(n, dtype=float) if positions is None else positions.astype(float)
    at = xs if at is None else at.astype(float)
    rw = np.ones(n) if weights is None else weights
    out = np.empty(len(at))
    q_eff = min(q, n)
    for i, x0 in enumerate(at):
        d = np.abs(xs - x0)
        idx = np.argsort(d, kind="stable")[:q_eff]
        h = d[idx].max()
        if q > n:
            h = h + (q - n) / 2.0
        h = max(h, 1e-9)
        u = d[idx] / h
        w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0) * rw[idx]
        if w.sum() <= 0:
            out[i] = y[idx].mean()
            continue
        xw = xs[idx]
        sw = w.sum()
        xm = (w * xw).sum() / sw
        ym = (w * y[idx]).sum() / sw
        sxx = (w * (xw - xm) ** 2).sum()
        b = (w * (xw - xm) * (y[idx] - ym)).sum() / sxx if sxx > 1e-12 else 0.0
        out[i] = ym + b * (x0 - xm)
    return out


def _odd(v: float) -> int:
    v = int(math.ceil(v))
    return v if v % 2 == 1 else v + 1


def stl(x: np.ndarray, period: int, seasonal: int = 7, inner: int = 2):
    """STL decomposition (Cleveland et al. 1990), non-robust, degree-1 loess smoothers."""
    n = len(x)
    trend_w = _odd(1.5 * period / (1 - 1.5 / seasonal))
    low_w = _odd(period + 1)
    trend = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        detr = x - trend
        cycle = np.empty(n + 2 * period)
        for s in range(period):
            idx = np.arange(s, n, period)
            if len(idx) == 0:
                continue
            pos = idx.astype(float)
            at = np.concatenate([[s - period], pos, [pos[-1] + period]])
            sm = _loess(detr[idx], seasonal, positions=pos, at=at)
            cycle[at.astype(int) + period] = sm
        c = cycle
        ma = np.convolve(c, np.ones(period) / period, mode="valid")
        ma = np.convolve(ma, np.ones(period) / period, mode="valid")
        ma = np.convolve(ma, np.ones(3) / 3, mode="valid")
        low = _loess(ma, low_w)
        season = c[period:period + n] - low[:n]
        trend = _loess(x - season, trend_w)
    resid = x - trend - season
    return trend, season, resid


def stl_decomposition(daily: DataFrame, col: str = "passengers", period: int = 365, min_values: int = 730,
                      drop_leap_day: bool = False, keys=KEYS) -> DataFrame:
    x = daily.filter(F.col(col).isNotNull())
    if drop_leap_day:
        x = x.filter(~((F.month(DATE) == 2) & (F.dayofmonth(DATE) == 29)))
    x = x.select(*keys, DATE, F.col(col).cast("double").alias("x"))
    key_schema = ", ".join(f"{k} string" for k in keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_values:
            return pd.DataFrame(columns=[*keys, DATE, "trend", "seasonal", "residual"])
        pdf = pdf.sort_values(DATE)
        trend, season, resid = stl(pdf["x"].to_numpy(float), period)
        out = pdf[[*keys, DATE]].copy()
        out["trend"], out["seasonal"], out["residual"] = trend, season, resid
        return out

    schema = f"{key_schema}, {DATE} date, trend double, seasonal double, residual double"
    return x.groupBy(*keys).applyInPandas(fit, schema)


FOURIER_ORDER = 5


def seasonal_components(daily: DataFrame, col: str = "passengers", keys=KEYS) -> DataFrame:
    """Trend, weekday and yearly Fourier parts of a per-series least-squares fit."""
    base = series.with_fourier(daily, FOURIER_ORDER, keys).withColumn(
        "_wd", ((F.dayofweek(DATE) + 5) % 7).cast("int")
    ).select(*keys, DATE, F.col(col).cast("double").alias("y"), "trend", "_wd",
             *[f"{f}_{k}" for k in range(1, FOURIER_ORDER + 1) for f in ("sin", "cos")])
    fourier = [f"{f}_{k}" for k in range(1, FOURIER_ORDER + 1) for f in ("sin", "cos")]
    key_schema = ", ".join(f"{k} string" for k in keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        wd = np.column_stack([(pdf["_wd"].to_numpy() == d).astype(float) for d in range(1, 7)])
        X = np.column_stack([np.ones(len(pdf)), pdf["trend"].to_numpy(float), wd, pdf[fourier].to_numpy(float)])
        ok = pdf["y"].notna().to_numpy()
        beta = np.zeros(X.shape[1])
        if ok.sum() > 0:
            beta, _ = _ols(X[ok], pdf["y"].to_numpy(float)[ok])
        out = pdf[[*keys, DATE]].copy()
        out["trend_part"] = X[:, :2] @ beta[:2]
        out["weekly"] = X[:, 2:8] @ beta[2:8]
        out["yearly"] = X[:, 8:] @ beta[8:]
        return out

    schema = f"{key_schema}, {DATE} date, trend_part double, weekly double, yearly double"
    return base.groupBy(*keys).applyInPandas(fit, schema)


def _innovations(y: np.ndarray, long_p: int) -> np.ndarray | None:
    """Residuals of a long autoregression, the innovation estimates of Hannan-Rissanen."""
    n = len(y)
    if long_p < 1 or n - long_p <= long_p + 2:
        return None
    X = np.column_stack([np.ones(n - long_p)] + [y[long_p - j:n - j] for j in range(1, long_p + 1)])
    _, e_hat = _ols(X, y[long_p:])
    return np.concatenate([np.zeros(long_p), e_hat])


def _arma_css(y: np.ndarray, p: int, q: int, start: int | None = None, innovations: np.ndarray | None = None):
    """ARMA(p, q) with constant by Hannan-Rissanen: long-AR innovations, then least squares.

    ``start`` fixes the first fitted row so that several orders are compared
    on the same sample (BIC is only comparable on identical rows).
    """
    n = len(y)
    m = max(p, q)
    if q > 0 and innovations is None:
        long_p = min(max(2 * (p + q), 10), n // 4)
        innovations = _innovations(y, long_p)
        if innovations is None:
            return None
        first = long_p + m
    else:
        first = m
    e = innovations if innovations is not None else np.zeros(n)
    start = max(first, start or 0)
    rows = n - start
    if rows <= p + q + 2:
        return None
    cols = [np.ones(rows)]
    cols += [y[start - j:n - j] for j in range(1, p + 1)]
    cols += [e[start - j:n - j] for j in range(1, q + 1)]
    X = np.column_stack(cols)
    beta, resid = _ols(X, y[start:])
    sse = float(resid @ resid)
    k = p + q + 1
    sigma2 = sse / rows
    if sigma2 <= 0:
        return None
    loglik = -0.5 * rows * (math.log(2 * math.pi * sigma2) + 1)
    bic = -2 * loglik + (k + 1) * math.log(rows)
    return bic, beta, rows


def arma_bic(y: np.ndarray, p: int, q: int, max_p: int, max_q: int) -> tuple[float, int]:
    """BIC of one ARMA(p, q) and its fitted rows, the same for all orders up to ``max_p``, ``max_q``."""
    long_p = min(max(2 * (max_p + max_q), 10), len(y) // 4)
    innovations = _innovations(y, long_p)
    found = None if innovations is None else _arma_css(y, p, q, long_p + max(max_p, max_q), innovations)
    return (found[0], found[2]) if found else (math.nan, 0)


def arima_order_selection(daily: DataFrame, col: str = "passengers", max_p: int = 8, max_q: int = 3, keys=KEYS) -> DataFrame:
    """BIC of every ARMA(p, q) with constant, p <= max_p, q <= max_q; the minimum is flagged per series.

    Every order of every series is a group of its own, so the grid of one long
    series is searched by many tasks.
    """
    orders = F.array(*(F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p in range(max_p + 1) for q in range(max_q + 1)))
    x = daily.filter(F.col(col).isNotNull()).select(*keys, DATE, F.col(col).cast("double").alias("x"), F.inline(orders))
    by = [*keys, "p", "q"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(DATE)["x"].to_numpy(float)
        out = pdf[by].iloc[:1].copy()
        out["bic"], out["n_obs"] = arma_bic(y, int(out["p"].iloc[0]), int(out["q"].iloc[0]), max_p, max_q)
        return out

    key_schema = ", ".join(f"{k} string" for k in keys)
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = x.repartition(parts, *by).groupBy(*by).applyInPandas(fit, f"{key_schema}, p int, q int, bic double, n_obs int")
    bic = F.when(~F.isnan("bic"), F.col("bic"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("bic").asc_nulls_last(), "p", "q"))
    return found.withColumn("bic", bic).withColumn("selected", (rank == 1) & F.col("bic").isNotNull())


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# --------------------------------------------------------------------------

_SERIES_SQL = """,
sx AS (
    SELECT corridor_name, train_departure_date_short, CAST(passengers AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY corridor_name ORDER BY train_departure_date_short) AS t,
           CAST(passengers AS DOUBLE) - avg(CAST(passengers AS DOUBLE)) OVER (PARTITION BY corridor_name) AS c,
           count(*) OVER (PARTITION BY corridor_name) AS n
    FROM daily WHERE passengers IS NOT NULL
)"""

AUTOCORRELATION_SQL = "WITH " + DAILY_CTE_SQL + _SERIES_SQL + """,
den AS (SELECT corridor_name, sum(c * c) AS d, max(n) AS n FROM sx GROUP BY 1),
lags AS (SELECT unnest(range(1, 61)) AS lag)
SELECT den.corridor_name, CAST(lags.lag AS INTEGER) AS lag,
       CASE WHEN den.d <> 0 THEN
           (SELECT sum(a.c * b.c) FROM sx a JOIN sx b
              ON a.corridor_name IS NOT DISTINCT FROM b.corridor_name AND b.t = a.t + lags.lag
            WHERE a.corridor_name IS NOT DISTINCT FROM den.corridor_name) / den.d END AS acf
FROM den CROSS JOIN lags WHERE lags.lag < den.n"""

PERIODOGRAM_SQL = "WITH " + DAILY_CTE_SQL + _SERIES_SQL + """,
freqs AS (
    SELECT DISTINCT corridor_name, n, unnest(range(1, CAST(floor(n / 2) AS BIGINT) + 1)) AS j FROM sx
),
terms AS (
    SELECT f.corridor_name, f.j, f.n,
           sum(s.c * cos(2 * pi() * f.j * (s.t - 1) / f.n)) AS re,
           sum(s.c * sin(2 * pi() * f.j * (s.t - 1) / f.n)) AS im
    FROM freqs f JOIN sx s ON s.corridor_name IS NOT DISTINCT FROM f.corridor_name
    WHERE CAST(f.n AS DOUBLE) / f.j <= 370
    GROUP BY 1, 2, 3
)
SELECT corridor_name, CAST(n AS DOUBLE) / j AS period, (re * re + im * im) / n AS power FROM terms"""

RESIDUAL_DIAGNOSTICS_SQL = "WITH " + DAILY_CTE_SQL + """,
preds AS (
    SELECT corridor_name, train_departure_date_short AS date,
           CAST(lag(passengers, 7) OVER w AS DOUBLE) - CAST(passengers AS DOUBLE) AS e
    FROM daily WINDOW w AS (PARTITION BY corridor_name ORDER BY train_departure_date_short)
),
r AS (
    SELECT corridor_name, date, e, row_number() OVER (PARTITION BY corridor_name ORDER BY date) AS t,
           count(*) OVER (PARTITION BY corridor_name) AS n,
           e - avg(e) OVER (PARTITION BY corridor_name) AS c
    FROM preds WHERE e IS NOT NULL
),
r2 AS (SELECT *, lag(c) OVER (PARTITION BY corridor_name ORDER BY t) AS c_prev FROM r),
a AS (
    SELECT corridor_name, max(n) AS n, sum(c * c) AS s2, sum(c * c_prev) AS s1, avg(c * c) AS m2,
           avg(c * c * c) AS m3, avg(c * c * c * c) AS m4,
           sum(e * e) FILTER (WHERE t > n - floor(n / 3)) AS last_part,
           sum(e * e) FILTER (WHERE t <= floor(n / 3)) AS first_part
    FROM r2 GROUP BY 1
),
b AS (
    SELECT corridor_name, n, CASE WHEN s2 <> 0 THEN s1 / s2 END AS r1,
           CASE WHEN first_part <> 0 THEN last_part / first_part END AS het_h,
           CASE WHEN m2 <> 0 THEN m3 / pow(m2, 1.5) END AS skew,
           CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) END AS kurtosis
    FROM a WHERE n >= 6
)
SELECT corridor_name, 'naive_7' AS model, CAST(n AS BIGINT) AS n, n * (n + 2) * r1 * r1 / (n - 1) AS lb_q, het_h,
       skew, kurtosis, n / 6.0 * (skew * skew + (kurtosis - 3) * (kurtosis - 3) / 4) AS jb
FROM b"""

PRICE_ELASTICITY_SQL = "WITH " + DAILY_CTE_SQL + """,
d AS (
    SELECT d.corridor_name, ln(CAST(d.passengers AS DOUBLE)) AS y, ln(r.price_ratio) AS x
    FROM daily d JOIN ratios r ON r.corridor_name IS NOT DISTINCT FROM d.corridor_name
     AND r.train_departure_date_short = d.train_departure_date_short
    WHERE d.passengers > 0 AND r.price_ratio > 0
),
a AS (
    SELECT corridor_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, count(*) AS n
    FROM d GROUP BY 1
)
SELECT corridor_name, CASE WHEN sxx > 0 THEN slope END AS elasticity, CASE WHEN sxx > 0 THEN intercept END AS intercept,
       r2, CASE WHEN sxx > 0 AND n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS std_error,
       CAST(n AS BIGINT) AS n
FROM a WHERE n >= 3"""
