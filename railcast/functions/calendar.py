"""Calendar expressions: weekday and year parts, Hijri day tags and Fourier terms."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UMM_AL_QURA_YEARS = range(1300, 1601)  # all years the calendar is defined for: 1882 to 2174
RAMADAN = 9
DHU_AL_HIJJA = 12
NO_TAG = "None"


def weekday_monday0(date: Column | str) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    c = F.col(date) if isinstance(date, str) else date
    return ((F.dayofweek(c) + 5) % 7).cast("int")


def with_calendar_parts(df: DataFrame, date_col: str, cap: int = 365) -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {
            "weekday": weekday_monday0(d),
            "day_name": F.date_format(d, "EEEE"),
            "month": F.month(d),
            "year": F.year(d),
            "day_of_year": F.dayofyear(d),
            "capped_day_of_year": F.least(F.dayofyear(d), F.lit(cap)),
        }
    )


_months: list[tuple] = []


def hijri_months(spark: SparkSession) -> list[tuple]:
    """First day, first day of the next month, year and month of every Umm al-Qura month, from Java's calendar."""
    if not _months:
        date_of = spark._jvm.java.time.chrono.HijrahDate.of
        names = [(year, month) for year in UMM_AL_QURA_YEARS for month in range(1, 13)]
        days = [date_of(year, month, 1).toEpochDay() for year, month in names]
        days.append(days[-1] + date_of(*names[-1], 1).lengthOfMonth())
        starts = [dt.date(1970, 1, 1) + dt.timedelta(days=day) for day in days]
        _months.extend((start, after, *name) for start, after, name in zip(starts, starts[1:], names))
    return _months


def hijri_days(spark: SparkSession) -> DataFrame:
    """One row per Gregorian day of the Umm al-Qura calendar, with its Hijri date and tag.

    The months are expanded with ``sequence``; their number is fixed, so the
    result can be broadcast (about 107,000 rows).
    """
    months = spark.createDataFrame(hijri_months(spark), "start date, next_start date, hijri_year int, hijri_month int")
    days = months.select(
        F.explode(F.sequence("start", F.date_sub("next_start", 1))).alias("day"),
        "start", "hijri_year", "hijri_month",
    ).withColumn("hijri_day", (F.datediff("day", "start") + 1).cast("int"))
    tag = (
        F.when(F.col("hijri_month") == RAMADAN, F.concat(F.lit("ramadan_"), F.col("hijri_day").cast("string")))
        .when(F.col("hijri_month") == DHU_AL_HIJJA, F.concat(F.lit("dul_hijja_"), F.col("hijri_day").cast("string")))
        .otherwise(F.lit(NO_TAG))
    )
    return days.select("day", "hijri_year", "hijri_month", "hijri_day", tag.alias("tag"))


def with_hijri(df: DataFrame, date_col: str, spark: SparkSession) -> DataFrame:
    """Attach hijri_day and hijri_tag ('None' for days outside the calendar)."""
    h = F.broadcast(hijri_days(spark).select(F.col("day").alias("_hday"), "hijri_day", F.col("tag").alias("hijri_tag")))
    return (
        df.join(h, F.col(date_col) == F.col("_hday"), "left")
        .drop("_hday")
        .withColumn("hijri_tag", F.coalesce("hijri_tag", F.lit(NO_TAG)))
    )


def hijri_day_tags(service_calendar: DataFrame, spark: SparkSession) -> DataFrame:
    h = F.broadcast(hijri_days(spark))
    return service_calendar.select("day").join(h, "day", "left").select(
        "day", "hijri_year", "hijri_month", "hijri_day", F.coalesce("tag", F.lit(NO_TAG)).alias("tag")
    )


def fourier_columns(day_of_year: Column, order: int = 5, year_days: float = 365.25) -> dict[str, Column]:
    """sin/cos pairs of the elapsed fraction of the year, k = 1..order."""
    f = day_of_year.cast("double") / year_days
    out = {}
    for k in range(1, order + 1):
        out[f"sin_{k}"] = F.sin(F.lit(2 * math.pi * k) * f)
        out[f"cos_{k}"] = F.cos(F.lit(2 * math.pi * k) * f)
    return out


# For the reference SQL: first Gregorian day of Umm al-Qura Hijri months, as (day, hijri year, hijri month).
# Covers Jumada al-Ula 1443 (December 2021) to Safar 1447 (July 2025).
UMM_AL_QURA_MONTH_STARTS = (
    ("2021-12-05", 1443, 5), ("2022-01-04", 1443, 6), ("2022-02-02", 1443, 7), ("2022-03-04", 1443, 8),
    ("2022-04-02", 1443, 9), ("2022-05-02", 1443, 10), ("2022-05-31", 1443, 11), ("2022-06-30", 1443, 12),
    ("2022-07-30", 1444, 1), ("2022-08-28", 1444, 2), ("2022-09-27", 1444, 3), ("2022-10-26", 1444, 4),
    ("2022-11-25", 1444, 5), ("2022-12-25", 1444, 6), ("2023-01-23", 1444, 7), ("2023-02-21", 1444, 8),
    ("2023-03-23", 1444, 9), ("2023-04-21", 1444, 10), ("2023-05-21", 1444, 11), ("2023-06-19", 1444, 12),
    ("2023-07-19", 1445, 1), ("2023-08-17", 1445, 2), ("2023-09-16", 1445, 3), ("2023-10-16", 1445, 4),
    ("2023-11-15", 1445, 5), ("2023-12-14", 1445, 6), ("2024-01-13", 1445, 7), ("2024-02-11", 1445, 8),
    ("2024-03-11", 1445, 9), ("2024-04-10", 1445, 10), ("2024-05-09", 1445, 11), ("2024-06-07", 1445, 12),
    ("2024-07-07", 1446, 1), ("2024-08-05", 1446, 2), ("2024-09-04", 1446, 3), ("2024-10-04", 1446, 4),
    ("2024-11-03", 1446, 5), ("2024-12-02", 1446, 6), ("2025-01-01", 1446, 7), ("2025-01-31", 1446, 8),
    ("2025-03-01", 1446, 9), ("2025-03-30", 1446, 10), ("2025-04-29", 1446, 11), ("2025-05-28", 1446, 12),
    ("2025-06-26", 1447, 1), ("2025-07-26", 1447, 2),
)
HIJRI_DAYS_SQL = "hijri_months(start, hijri_year, hijri_month) AS (VALUES " + ", ".join(
    f"(DATE '{d}', {y}, {m})" for d, y, m in UMM_AL_QURA_MONTH_STARTS
) + """),
hijri_ranges AS (
    SELECT start, lead(start) OVER (ORDER BY start) AS next_start, hijri_year, hijri_month FROM hijri_months
),
hijri_day_table AS (
    SELECT CAST(d.day AS DATE) AS day, hijri_year, hijri_month,
           CAST(datediff('day', start, CAST(d.day AS DATE)) + 1 AS INTEGER) AS hijri_day
    FROM hijri_ranges, LATERAL (SELECT unnest(generate_series(start, next_start - 1, INTERVAL 1 DAY)) AS day) d
    WHERE next_start IS NOT NULL
)"""

HIJRI_DAY_TAGS_SQL = "WITH " + HIJRI_DAYS_SQL + """
SELECT c.day, h.hijri_year, h.hijri_month, h.hijri_day,
       CASE WHEN h.hijri_month = 9 THEN 'ramadan_' || h.hijri_day
            WHEN h.hijri_month = 12 THEN 'dul_hijja_' || h.hijri_day ELSE 'None' END AS tag
FROM service_calendar c LEFT JOIN hijri_day_table h ON h.day = c.day"""
