"""Daily demand series per corridor and the descriptive tables built on them.

The daily series is an aggregate of the train-class mart: one row per
(corridor, train date).  Its size grows with days x corridors, not with the
ticket volume, so windows over a corridor series stay small however large the
fact tables are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.operators import mart
from railcast.sources.tables import RailTables

DATE = "train_departure_date_short"
DEFAULT_LAST_DAY = dt.date(2024, 12, 31)

# Weights of the fare-level mix: intermediate and maximum fares relative to minimum.
INTERMEDIATE_MIX_WEIGHT = 0.3
MAXIMUM_MIX_WEIGHT = 0.6

DAILY_DEMAND_COLUMNS = (
    "corridor_name", DATE, "train_year", "train_week_num", "day_category", "passengers",
    "number_of_services", "revenue", "revenue_without_promotion", "passengers_km", "seats_km",
    "price_mix_ratio",
)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def daily_series(mart_rows: DataFrame) -> DataFrame:
    """Daily corridor sums of the mart: demand, revenue, distance, price mix and segments.

    Services = round-half-up(sum of class-row compositions / 2), since every
    train has one row per class.  Rows with no corridor form their own group.
    """
    passengers = F.sum("total_occupancy")
    mix = (
        (F.sum("intermediate_tickets") + F.sum("intermediate_tickets_promo")) * INTERMEDIATE_MIX_WEIGHT
        + (F.sum("maximum_tickets") + F.sum("maximum_tickets_promo")) * MAXIMUM_MIX_WEIGHT
    )
    std = (
        _zero("minimum_standard_price") + _zero("intermediate_standard_price")
        + _zero("maximum_standard_price") + _zero("no_level_standard_price")
    )
    return mart_rows.groupBy("corridor_name", DATE).agg(
        F.max("train_year").alias("train_year"),
        F.max("train_week_num").alias("train_week_num"),
        F.max("day_category").alias("day_category"),
        passengers.alias("passengers"),
        F.round(F.sum("composition") / F.lit(2.0)).cast("int").alias("number_of_services"),
        F.sum("total_amount_wo_vat").cast("decimal(38,2)").alias("revenue"),
        F.sum(std).cast("decimal(38,4)").alias("revenue_without_promotion"),
        F.sum("passengers_km").cast("decimal(38,2)").alias("passengers_km"),
        F.sum("seats_km").cast("decimal(38,2)").alias("seats_km"),
        F.when(passengers == 0, F.lit(None)).otherwise(F.lit(1.0) + mix.cast("double") / passengers).alias("price_mix_ratio"),
        *[F.sum(col).alias(col) for col in mart.NATIONALITY_COLUMNS.values()],
        F.sum("residents").alias("residents"),
        F.sum("non_residents").alias("non_residents"),
    )


def daily_demand_full(tables: RailTables, date_from=mart.DEFAULT_FROM, date_to=mart.DEFAULT_TO) -> DataFrame:
    return daily_series(mart.metrics_class(tables, date_from, date_to))


def daily_demand(tables: RailTables, date_from=mart.DEFAULT_FROM, date_to=mart.DEFAULT_TO) -> DataFrame:
    return daily_demand_full(tables, date_from, date_to).select(*DAILY_DEMAND_COLUMNS)


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def with_ratios(daily: DataFrame) -> DataFrame:
    """Load factor (2 places, half to even), yield and price ratio; NULL on zero or NULL divisors."""
    return (
        daily.withColumn("load_factor", F.bround(_ratio("passengers_km", "seats_km"), 2))
        .withColumn("yield", _ratio("revenue", "passengers_km"))
        .withColumn("price_ratio", _ratio("revenue", "revenue_without_promotion"))
    )


def demand_ratios(daily: DataFrame) -> DataFrame:
    return with_ratios(daily).select("corridor_name", DATE, "load_factor", "yield", "price_ratio")


def filter_dates(daily: DataFrame, start=None, end=None, corridor: str | None = None, last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Inclusive date range with either end optional, an optional corridor, and no day after ``last_day``."""
    out = daily
    if start is not None:
        out = out.filter(F.col(DATE) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col(DATE) <= F.lit(end).cast("date"))
    if last_day is not None:
        out = out.filter(F.col(DATE) <= F.lit(last_day).cast("date"))
    if corridor is not None:
        out = out.filter(F.col("corridor_name") == corridor)
    return out


def filter_demand_dates(daily: DataFrame, start=None, end=None, corridor=None, last_day=DEFAULT_LAST_DAY) -> DataFrame:
    return filter_dates(daily, start, end, corridor, last_day).select("corridor_name", DATE, "passengers")


def dashboard_daily(daily: DataFrame, start=None, end=None, corridor=None, last_day=DEFAULT_LAST_DAY) -> DataFrame:
    return filter_dates(daily, start, end, corridor, last_day).select(
        "corridor_name", DATE, "passengers",
        F.round(_ratio("passengers_km", "seats_km"), 2).alias("load_factor"),
        F.date_format(DATE, "EEEE").alias("weekday_name"),
    )


def remainder_segments(daily_full: DataFrame) -> DataFrame:
    """Other nationalities and residents as passengers minus the listed parts."""
    listed = sum((_zero(c) for c in mart.NATIONALITY_COLUMNS.values()), F.lit(0))
    return daily_full.select(
        "corridor_name", DATE, "passengers",
        (F.col("passengers") - listed).alias("other_nationalities"),
        (F.col("passengers") - _zero("non_residents")).alias("residents_by_remainder"),
    )


def segment_daily_series(daily_full: DataFrame) -> DataFrame:
    """Long daily passenger series per hierarchy and segment; each hierarchy sums to passengers."""
    listed = sum((_zero(c) for c in mart.NATIONALITY_COLUMNS.values()), F.lit(0))
    parts = [
        F.struct(F.lit("nationality").alias("hierarchy"), F.lit(code).alias("segment"), _zero(col).cast("long").alias("passengers"))
        for code, col in mart.NATIONALITY_COLUMNS.items()
    ]
    parts.append(
        F.struct(F.lit("nationality").alias("hierarchy"), F.lit("other").alias("segment"),
                 (F.col("passengers") - listed).cast("long").alias("passengers"))
    )
    parts.append(
        F.struct(F.lit("residency").alias("hierarchy"), F.lit("non_residents").alias("segment"),
                 _zero("non_residents").cast("long").alias("passengers"))
    )
    parts.append(
        F.struct(F.lit("residency").alias("hierarchy"), F.lit("residents").alias("segment"),
                 (F.col("passengers") - _zero("non_residents")).cast("long").alias("passengers"))
    )
    return daily_full.select("corridor_name", DATE, F.inline(F.array(*parts)))


def monthly_nationalities(tables: RailTables, include_other: bool = False,
                          date_from=mart.DEFAULT_FROM, date_to=mart.DEFAULT_TO) -> DataFrame:
    """Monthly travelled tickets per corridor and listed nationality (optionally 'other')."""
    tickets = mart.travelled_ticket_rows(tables, date_from, date_to).select(
        F.col("train5").alias("train_number"), "od", DATE, "nationality"
    )
    routed = mart.with_route(tickets, tables.corridor_ods)
    listed = list(mart.NATIONALITY_COLUMNS)
    nat = F.when(F.col("nationality").isin(*listed), F.col("nationality"))
    if include_other:
        nat = nat.otherwise(F.lit("other"))
    return (
        routed.withColumn("_nat", nat)
        .filter(F.col("_nat").isNotNull())
        .groupBy("corridor_name", F.trunc(DATE, "month").alias("month"), F.col("_nat").alias("nationality"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def weekday_distribution(daily: DataFrame) -> DataFrame:
    """Box-plot numbers of daily passengers per corridor and weekday (Sunday = 1)."""
    days = daily.filter(F.col("passengers").isNotNull()).select(
        "corridor_name", F.dayofweek(DATE).alias("weekday"), F.col("passengers").cast("double").alias("x")
    )
    stats = days.groupBy("corridor_name", "weekday").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        "corridor_name", "weekday", "days",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    same = F.expr("l.corridor_name <=> r.corridor_name AND l.weekday = r.weekday")  # trains off all corridors count too
    spread = stats.select("corridor_name", "weekday", "q1", "q3", "iqr").alias("r")
    whiskers = days.alias("l").join(spread, same).groupBy("l.corridor_name", "l.weekday").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.count(F.when((F.col("x") < lo) | (F.col("x") > hi), 1)).alias("_out"),
    )
    joined = stats.alias("l").join(whiskers.alias("r"), same)
    return joined.select(
        "l.corridor_name", "l.weekday", "days", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("_out").alias("outliers"),
    )


def complete_weeks(daily: DataFrame) -> DataFrame:
    """Keep corridor days of business weeks that have all seven days, with weekly services."""
    w = Window.partitionBy("corridor_name", "train_year", "train_week_num")
    return (
        daily.withColumn("_days", F.count(F.lit(1)).over(w))
        .withColumn("week_services", F.sum("number_of_services").over(w).cast("long"))
        .filter(F.col("_days") == 7)
        .select("corridor_name", DATE, "train_year", "train_week_num", "passengers", "week_services")
    )


PROFILE_MEASURES = ("passengers", "number_of_services", "price_mix_ratio")


def column_profile(daily: DataFrame, columns=PROFILE_MEASURES) -> DataFrame:
    """NULL count, count, mean, sample deviation, min, quartiles and max per corridor and measure."""
    long = daily.select(
        "corridor_name",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])),
    )
    return long.groupBy("corridor_name", "column").agg(
        F.count(F.when(F.col("x").isNull(), 1)).alias("nulls"),
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.percentile("x", F.lit(0.25)).alias("q25"),
        F.percentile("x", F.lit(0.5)).alias("q50"),
        F.percentile("x", F.lit(0.75)).alias("q75"),
        F.max("x").alias("max"),
    )


CORRELATION_MEASURES = ("passengers", "number_of_services", "price_mix_ratio", "price_ratio")


def correlation_matrix(daily_with_ratios: DataFrame, columns=CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of measures per corridor."""
    aggs = []
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1:]]
    for x, y in pairs:
        cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
        both = cx.isNotNull() & cy.isNotNull()
        ok = (F.count(F.when(both, 1)) >= 2) & (F.var_pop(F.when(both, cx)) > 0) & (F.var_pop(F.when(both, cy)) > 0)
        aggs.append(F.when(ok, F.corr(cx, cy)).alias(f"{x}|{y}"))
    wide = daily_with_ratios.groupBy("corridor_name").agg(*aggs)
    parts = []
    for x, y in pairs:
        parts.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"`{x}|{y}`").alias("corr")))
        parts.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(f"`{x}|{y}`").alias("corr")))
    return wide.select("corridor_name", F.inline(F.array(*parts)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# --------------------------------------------------------------------------

DAILY_CTE_SQL = mart.MART_CTE_SQL + """,
daily AS (
    SELECT cr.corridor_name, cr.train_departure_date_short,
           coalesce(max(c.week_year), 0) AS train_year, coalesce(max(c.week_num), 0) AS train_week_num,
           coalesce(max(c.category), 'No info') AS day_category,
           sum(total_occupancy) AS passengers,
           CAST(round(sum(composition) / 2.0) AS INTEGER) AS number_of_services,
           CAST(sum(total_amount_wo_vat) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(coalesce(minimum_standard_price, 0) + coalesce(intermediate_standard_price, 0)
                  + coalesce(maximum_standard_price, 0) + coalesce(no_level_standard_price, 0)) AS DECIMAL(38,4))
             AS revenue_without_promotion,
           CAST(sum(passengers_km) AS DECIMAL(38,2)) AS passengers_km,
           CAST(sum(CAST(available_seats AS DECIMAL(20,0)) * route_km) AS DECIMAL(38,2)) AS seats_km,
           CASE WHEN sum(total_occupancy) = 0 THEN NULL
                ELSE 1 + CAST((sum(intermediate_tickets) + sum(intermediate_tickets_promo)) * 0.3
                            + (sum(maximum_tickets) + sum(maximum_tickets_promo)) * 0.6 AS DOUBLE)
                         / sum(total_occupancy) END AS price_mix_ratio,
           sum(residents) AS residents, sum(non_residents) AS non_residents,
           """ + mart.NATIONALITY_SUMS_SQL + """
    FROM class_rows cr LEFT JOIN service_calendar c ON c.day = cr.train_departure_date_short
    GROUP BY 1, 2
),
ratios AS (
    SELECT corridor_name, train_departure_date_short,
           round_even(CAST(passengers_km AS DOUBLE) / nullif(CAST(seats_km AS DOUBLE), 0), 2) AS load_factor,
           CAST(revenue AS DOUBLE) / nullif(CAST(passengers_km AS DOUBLE), 0) AS yield,
           CAST(revenue AS DOUBLE) / nullif(CAST(revenue_without_promotion AS DOUBLE), 0) AS price_ratio
    FROM daily
)"""

DAILY_DEMAND_SQL = "WITH " + DAILY_CTE_SQL + " SELECT " + ", ".join(DAILY_DEMAND_COLUMNS) + " FROM daily"

_LISTED_SUM_SQL = " + ".join(f"coalesce({n}, 0)" for n in mart.NATIONALITY_COLUMNS.values())

REMAINDER_SEGMENTS_SQL = "WITH " + DAILY_CTE_SQL + f"""
SELECT corridor_name, train_departure_date_short, passengers,
       passengers - ({_LISTED_SUM_SQL}) AS other_nationalities,
       passengers - coalesce(non_residents, 0) AS residents_by_remainder
FROM daily"""

SEGMENT_DAILY_SERIES_SQL = "WITH " + DAILY_CTE_SQL + """
SELECT corridor_name, train_departure_date_short, 'nationality' AS hierarchy, seg AS segment, CAST(v AS BIGINT) AS passengers
FROM (SELECT corridor_name, train_departure_date_short, """ + ", ".join(
    f"coalesce({n}, 0) AS \"{code}\"" for code, n in mart.NATIONALITY_COLUMNS.items()
) + f""", passengers - ({_LISTED_SUM_SQL}) AS other FROM daily)
UNPIVOT INCLUDE NULLS (v FOR seg IN (""" + ", ".join(f'"{c}"' for c in mart.NATIONALITY_COLUMNS) + """, other))
UNION ALL
SELECT corridor_name, train_departure_date_short, 'residency', 'non_residents', CAST(coalesce(non_residents, 0) AS BIGINT)
FROM daily
UNION ALL
SELECT corridor_name, train_departure_date_short, 'residency', 'residents',
       CAST(passengers - coalesce(non_residents, 0) AS BIGINT)
FROM daily"""

DEMAND_RATIOS_SQL = "WITH " + DAILY_CTE_SQL + " SELECT * FROM ratios"

FILTER_DEMAND_DATES_SQL = "WITH " + DAILY_CTE_SQL + """
SELECT corridor_name, train_departure_date_short, passengers FROM daily
WHERE train_departure_date_short <= DATE '2024-12-31'"""

DASHBOARD_DAILY_SQL = "WITH " + DAILY_CTE_SQL + """
SELECT corridor_name, train_departure_date_short, passengers,
       round(CAST(passengers_km AS DOUBLE) / nullif(CAST(seats_km AS DOUBLE), 0), 2) AS load_factor,
       dayname(train_departure_date_short) AS weekday_name
FROM daily WHERE train_departure_date_short <= DATE '2024-12-31'"""

COMPLETE_WEEKS_SQL = "WITH " + DAILY_CTE_SQL + """
SELECT corridor_name, train_departure_date_short, train_year, train_week_num, passengers, week_services FROM (
    SELECT *, count(*) OVER w AS n_days, CAST(sum(number_of_services) OVER w AS BIGINT) AS week_services
    FROM daily WINDOW w AS (PARTITION BY corridor_name, train_year, train_week_num))
WHERE n_days = 7"""

WEEKDAY_DISTRIBUTION_SQL = "WITH " + DAILY_CTE_SQL + """,
d AS (SELECT corridor_name, dayofweek(train_departure_date_short) + 1 AS weekday, CAST(passengers AS DOUBLE) AS x
      FROM daily WHERE passengers IS NOT NULL),
s AS (SELECT corridor_name, weekday, count(*) AS days,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM d GROUP BY 1, 2)
SELECT s.corridor_name, s.weekday, s.days, s.q1, s.median, s.q3,
       min(d.x) FILTER (WHERE d.x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(d.x) FILTER (WHERE d.x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       count(*) FILTER (WHERE d.x < s.q1 - 1.5 * (s.q3 - s.q1) OR d.x > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
FROM s JOIN d ON d.corridor_name IS NOT DISTINCT FROM s.corridor_name AND d.weekday = s.weekday
GROUP BY s.corridor_name, s.weekday, s.days, s.q1, s.median, s.q3"""

COLUMN_PROFILE_SQL = "WITH " + DAILY_CTE_SQL + """,
l AS (SELECT corridor_name, 'passengers' AS "column", CAST(passengers AS DOUBLE) AS x FROM daily
      UNION ALL SELECT corridor_name, 'number_of_services', CAST(number_of_services AS DOUBLE) FROM daily
      UNION ALL SELECT corridor_name, 'price_mix_ratio', price_mix_ratio FROM daily)
SELECT corridor_name, "column", count(*) FILTER (WHERE x IS NULL) AS nulls, count(x) AS count, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY 1, 2"""

MONTHLY_NATIONALITIES_SQL = "WITH " + mart.MART_CTE_SQL + """
SELECT r.corridor_name, CAST(date_trunc('month', t.train_departure_date_short) AS DATE) AS month,
       t.nationality, count(*) AS tickets
FROM travelled t
LEFT JOIN routes r ON try_cast(substr(t.train5, 2, 1) AS INTEGER) = r.digit_corridor
                  AND try_cast(substr(t.train5, 5, 1) AS INTEGER) % 2 = r.parity
WHERE t.nationality IN ('SA', 'EG', 'PK', 'IN', 'YE', 'ID', 'JO', 'US', 'GB')
GROUP BY 1, 2, 3"""

_CORR_MEASURES = ("passengers", "number_of_services", "price_mix_ratio", "price_ratio")

CORRELATION_MATRIX_SQL = "WITH " + DAILY_CTE_SQL + """,
m AS (
    SELECT d.corridor_name, CAST(d.passengers AS DOUBLE) AS passengers,
           CAST(d.number_of_services AS DOUBLE) AS number_of_services, d.price_mix_ratio, r.price_ratio
    FROM daily d JOIN ratios r ON r.corridor_name IS NOT DISTINCT FROM d.corridor_name
     AND r.train_departure_date_short = d.train_departure_date_short
),
pairs AS (""" + "\n    UNION ALL\n".join(
    f"""    SELECT corridor_name, '{x}' AS x, '{y}' AS y,
           CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0
                 AND var_pop(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0
                THEN corr({y}, {x}) END AS corr
    FROM m GROUP BY corridor_name"""
    for x in _CORR_MEASURES for y in _CORR_MEASURES if x != y
) + """
)
SELECT * FROM pairs"""
