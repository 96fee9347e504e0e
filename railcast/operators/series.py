"""Window operators over daily corridor series.

Every operator partitions by the series keys and orders by date, so all
series are processed in one job.  A series holds one row per day, so each
window partition is bounded by the number of days, never by ticket volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.calendar import fourier_columns, with_calendar_parts
from railcast.operators.demand import DAILY_CTE_SQL

DATE = "train_departure_date_short"
KEYS = ("corridor_name",)
DEFAULT_ELASTICITY = -0.7661
DEMAND_LAGS = (7, 14, 354, 364)


def ordered(keys=KEYS, date_col=DATE):
    return Window.partitionBy(*keys).orderBy(date_col)


def with_lags(df: DataFrame, col: str = "passengers", lags=DEMAND_LAGS, keys=KEYS, prefix: str = "lag_") -> DataFrame:
    """Row lags within each series (rows, not calendar days)."""
    w = ordered(keys)
    return df.withColumns({f"{prefix}{k}": F.lag(col, k).over(w) for k in lags})


def rolling_mean(col: str = "passengers", n: int = 6, keys=KEYS, past_only: bool = False) -> Column:
    """Mean of the last ``n`` rows (including the current one unless ``past_only``).

    NULL until the window holds ``n`` rows, and NULL when any value in it is NULL.
    """
    lo, hi = (-n, -1) if past_only else (-(n - 1), 0)
    w = ordered(keys).rowsBetween(lo, hi)
    full = (F.count(F.lit(1)).over(w) == n) & (F.count(col).over(w) == n)
    return F.when(full, F.avg(col).over(w))


def first_difference(df: DataFrame, col: str = "passengers", keys=KEYS) -> DataFrame:
    w = ordered(keys)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("diff", F.col(col) - F.lag(col, 1).over(w))
        .filter(F.col("_rn") > 1)
        .drop("_rn")
    )


def with_split(df: DataFrame, keys=KEYS, fraction: float = 0.8, cutoff=None) -> DataFrame:
    """'train' for the first floor(fraction x n) rows of each series (or up to ``cutoff``), else 'test'."""
    if cutoff is not None:
        return df.withColumn(
            "split", F.when(F.col(DATE) <= F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))
        )
    w = ordered(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn(
        "split", F.when(F.row_number().over(w) <= F.floor(n * fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def with_time_index(df: DataFrame, keys=KEYS) -> DataFrame:
    first = F.min(DATE).over(Window.partitionBy(*keys))
    day_index = F.datediff(F.col(DATE), first)
    return df.withColumns(
        {
            "year_index": (F.year(DATE) - F.year(first)).cast("int"),
            "day_index": day_index.cast("int"),
            "week_index": F.floor(day_index / 7).cast("int"),
        }
    )


def standardized(col: str, keys=KEYS) -> Column:
    """Z-score with the population deviation of the series; 0 for a constant series."""
    w = Window.partitionBy(*keys)
    x = F.col(col).cast("double")
    sd = F.stddev_pop(x).over(w)
    return F.when(x.isNull(), F.lit(None)).when(sd == 0, F.lit(0.0)).otherwise((x - F.avg(x).over(w)) / sd)


def price_adjust(y: Column, ratio: Column, e: float = DEFAULT_ELASTICITY) -> Column:
    """Demand restated at standard prices: y x ratio^(-e)."""
    return y.cast("double") * F.pow(ratio, F.lit(-e))


def price_restore(y: Column, ratio: Column, e: float = DEFAULT_ELASTICITY) -> Column:
    """Inverse of ``price_adjust``: y x ratio^e."""
    return y * F.pow(ratio, F.lit(e))


def with_fourier(df: DataFrame, order: int = 5, keys=KEYS) -> DataFrame:
    indexed = with_time_index(df, keys)
    return indexed.withColumn("trend", (F.col("day_index") + 1).cast("int")).withColumns(
        fourier_columns(F.dayofyear(DATE), order)
    )


def sequence_windows(df: DataFrame, col: str = "passengers", encoder: int = 90, horizon: int = 14, keys=KEYS) -> DataFrame:
    """Encoder history and horizon targets starting at every row with enough rows after it.

    Values are gathered as structs so NULLs keep their place in the arrays.
    The last sample of each series is marked for validation.
    """
    w = ordered(keys)
    hist_w = w.rowsBetween(0, encoder - 1)
    tgt_w = w.rowsBetween(encoder, encoder + horizon - 1)
    cell = F.struct(F.col(col).cast("double").alias("v"))
    samples = (
        df.withColumn("_hist", F.collect_list(cell).over(hist_w))
        .withColumn("_tgt", F.collect_list(cell).over(tgt_w))
        .filter((F.size("_hist") == encoder) & (F.size("_tgt") == horizon))
    )
    last = F.max(DATE).over(Window.partitionBy(*keys))
    return samples.select(
        *keys,
        F.col(DATE).alias("start_date"),
        F.transform("_hist", lambda s: s["v"]).alias("history"),
        F.transform("_tgt", lambda s: s["v"]).alias("target"),
        (F.col(DATE) == last).alias("is_validation"),
    )


def calendar_parts(df: DataFrame) -> DataFrame:
    return with_calendar_parts(df, DATE)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# --------------------------------------------------------------------------

def _daily_sql(body: str) -> str:
    return "WITH " + DAILY_CTE_SQL + body


DAILY_WINDOW_SQL = " WINDOW w AS (PARTITION BY corridor_name ORDER BY train_departure_date_short)"

DEMAND_LAGS_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short, passengers,
       lag(passengers, 7) OVER w AS lag_7, lag(passengers, 14) OVER w AS lag_14,
       lag(passengers, 354) OVER w AS lag_354, lag(passengers, 364) OVER w AS lag_364
FROM daily""" + DAILY_WINDOW_SQL)

ROLLING_MEAN_6_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short,
       CASE WHEN count(*) OVER r = 6 AND count(passengers) OVER r = 6 THEN avg(passengers) OVER r END AS rolling6
FROM daily
WINDOW r AS (PARTITION BY corridor_name ORDER BY train_departure_date_short ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)""")

FIRST_DIFFERENCE_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short, diff FROM (
    SELECT corridor_name, train_departure_date_short, passengers - lag(passengers) OVER w AS diff,
           row_number() OVER w AS rn
    FROM daily""" + DAILY_WINDOW_SQL + ") WHERE rn > 1")

CHRONOLOGICAL_SPLIT_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short,
       CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY corridor_name))
            THEN 'train' ELSE 'test' END AS split
FROM daily""" + DAILY_WINDOW_SQL)

TIME_INDEX_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short,
       CAST(year(train_departure_date_short) - year(min(train_departure_date_short) OVER p) AS INTEGER) AS year_index,
       CAST(train_departure_date_short - min(train_departure_date_short) OVER p AS INTEGER) AS day_index,
       CAST(floor((train_departure_date_short - min(train_departure_date_short) OVER p) / 7) AS INTEGER) AS week_index
FROM daily WINDOW p AS (PARTITION BY corridor_name)""")

STANDARDIZED_MEASURES_SQL = _daily_sql("""
SELECT d.corridor_name, d.train_departure_date_short,
       CASE WHEN r.yield IS NULL THEN NULL WHEN stddev_pop(r.yield) OVER p = 0 THEN 0
            ELSE (r.yield - avg(r.yield) OVER p) / stddev_pop(r.yield) OVER p END AS yield_z,
       CASE WHEN d.number_of_services IS NULL THEN NULL WHEN stddev_pop(d.number_of_services) OVER p = 0 THEN 0
            ELSE (d.number_of_services - avg(d.number_of_services) OVER p) / stddev_pop(d.number_of_services) OVER p
       END AS services_z
FROM daily d JOIN ratios r ON r.corridor_name IS NOT DISTINCT FROM d.corridor_name
 AND r.train_departure_date_short = d.train_departure_date_short
WINDOW p AS (PARTITION BY d.corridor_name)""")

PRICE_ADJUSTED_DEMAND_SQL = _daily_sql("""
SELECT d.corridor_name, d.train_departure_date_short,
       d.passengers * pow(r.price_ratio, 0.7661) AS adjusted,
       d.passengers * pow(r.price_ratio, 0.7661) * pow(r.price_ratio, -0.7661) AS restored
FROM daily d JOIN ratios r ON r.corridor_name IS NOT DISTINCT FROM d.corridor_name
 AND r.train_departure_date_short = d.train_departure_date_short""")

CALENDAR_PARTS_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short,
       CAST(isodow(train_departure_date_short) - 1 AS INTEGER) AS weekday,
       dayname(train_departure_date_short) AS day_name,
       CAST(month(train_departure_date_short) AS INTEGER) AS month,
       CAST(year(train_departure_date_short) AS INTEGER) AS year,
       CAST(dayofyear(train_departure_date_short) AS INTEGER) AS day_of_year,
       CAST(least(dayofyear(train_departure_date_short), 365) AS INTEGER) AS capped_day_of_year
FROM daily""")

FOURIER_TERMS_SQL = _daily_sql("""
SELECT corridor_name, train_departure_date_short,
       CAST(train_departure_date_short - min(train_departure_date_short) OVER (PARTITION BY corridor_name) + 1 AS INTEGER)
         AS trend, """ + ", ".join(
    f"sin(2 * pi() * {k} * dayofyear(train_departure_date_short) / 365.25) AS sin_{k}, "
    f"cos(2 * pi() * {k} * dayofyear(train_departure_date_short) / 365.25) AS cos_{k}"
    for k in range(1, 6)
) + " FROM daily")

TRAINING_ROWS_SQL = _daily_sql("""
SELECT * FROM (
    SELECT corridor_name, train_departure_date_short, passengers,
           lag(passengers, 7) OVER w AS lag_7, lag(passengers, 364) OVER w AS lag_364,
           CASE WHEN count(*) OVER r = 6 AND count(passengers) OVER r = 6 THEN avg(passengers) OVER r END AS rolling6
    FROM daily
    WINDOW w AS (PARTITION BY corridor_name ORDER BY train_departure_date_short),
           r AS (PARTITION BY corridor_name ORDER BY train_departure_date_short ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
WHERE passengers IS NOT NULL AND lag_7 IS NOT NULL AND lag_364 IS NOT NULL AND rolling6 IS NOT NULL""")

SEQUENCE_WINDOWS_SQL = _daily_sql(""",
w AS (
    SELECT corridor_name, train_departure_date_short AS start_date,
           list(CAST(passengers AS DOUBLE)) OVER (PARTITION BY corridor_name ORDER BY train_departure_date_short
                                                  ROWS BETWEEN CURRENT ROW AND 89 FOLLOWING) AS history,
           list(CAST(passengers AS DOUBLE)) OVER (PARTITION BY corridor_name ORDER BY train_departure_date_short
                                                  ROWS BETWEEN 90 FOLLOWING AND 103 FOLLOWING) AS target
    FROM daily
),
s AS (SELECT * FROM w WHERE len(history) = 90 AND len(target) = 14)
SELECT corridor_name, start_date, history, target,
       start_date = max(start_date) OVER (PARTITION BY corridor_name) AS is_validation
FROM s""")
