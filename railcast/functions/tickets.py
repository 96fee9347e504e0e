"""Ticket-level derivations: train dating, readable keys and phone cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Departures at or before this time of day belong to the previous service day.
SERVICE_DAY_START_SECONDS = 5 * 3600


def pad_train(col: Column | str) -> Column:
    """Train numbers lose leading zeros in some reports; compare them padded to 5."""
    return F.lpad(F.col(col) if isinstance(col, str) else col, 5, "0")


def clock_seconds(col: Column | str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` string, NULL when malformed."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    s = F.try_element_at(parts, F.lit(3)).try_cast("int")
    return h * 3600 + m * 60 + s


def time_of_day_seconds(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def padded_timetable(timetable: DataFrame) -> DataFrame:
    """One origin departure time per padded train number."""
    return (
        timetable.groupBy(pad_train("train_number").alias("_train5"))
        .agg(F.min("departure_time").alias("train_time"))
        .withColumn("_train_secs", clock_seconds("train_time"))
    )


def with_service_dates(tickets: DataFrame, timetable: DataFrame, boarding_col: str = "departure_date") -> DataFrame:
    """Add the train's own departure date and time and its service day.

    A ticket boards at its OD origin, which can be after midnight of the
    train's date: when the timetable's origin time is later in the day than
    the boarding time, the train left the day before.  Trains leaving at or
    before 05:00 belong to the previous service day.  Tickets whose train has
    no timetable row get NULLs.
    """
    tt = padded_timetable(timetable)
    joined = tickets.withColumn("_train5", pad_train("train_number")).join(tt, "_train5", "left")
    tod = time_of_day_seconds(boarding_col)
    day = F.to_date(F.col(boarding_col))
    train_date = F.when(F.col("_train_secs").isNull(), F.lit(None)).when(
        F.col("_train_secs") > tod, F.date_sub(day, 1)
    ).otherwise(day)
    return (
        joined.withColumn("train_departure_date_short", train_date)
        .withColumn(
            "train_departure_date_time",
            F.col("train_departure_date_short").cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.col("_train_secs")),
        )
        .withColumn(
            "service_date",
            F.when(
                F.col("_train_secs") <= SERVICE_DAY_START_SECONDS,
                F.date_sub("train_departure_date_short", 1),
            ).otherwise(F.col("train_departure_date_short")),
        )
        .drop("_train5", "_train_secs")
    )


def train_service_dates(tickets: DataFrame, timetable: DataFrame) -> DataFrame:
    """Per ticket row: train departure date and time, and service day."""
    return with_service_dates(
        tickets.select("ticket_number", "departure_date", "train_number"), timetable
    ).select(
        "ticket_number",
        "departure_date",
        "train_departure_date_time",
        "train_departure_date_short",
        "service_date",
    )


def ticket_keys(tickets: DataFrame) -> DataFrame:
    """Readable keys of each ticket row: train-OD, date-train-OD, stretch, hour, weekday, ISO week."""
    train_od = F.concat_ws(" - ", "train_number", "od")
    return tickets.select(
        "ticket_number",
        F.concat(F.col("train_number"), F.lit(" - "), F.col("od")).alias("train_od"),
        F.concat(F.date_format("departure_date", "yyyy-MM-dd"), F.lit(" - "), train_od).alias("train_key"),
        F.substring("train_number", 1, 2).alias("stretch"),
        F.date_format("departure_date", "HH:mm").alias("train_hour"),
        F.date_format("departure_date", "EEE").alias("week_day"),
        F.weekofyear("departure_date").alias("week_num"),
    )


def clean_phone(prefix: Column | str, phone: Column | str, keep: int = 14) -> Column:
    """Strip a literal leading dial prefix once, remove dashes, keep ``keep`` characters.

    A NULL phone stays NULL; a NULL prefix strips nothing.
    """
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    t = F.col(phone) if isinstance(phone, str) else phone
    without_prefix = F.when(
        p.isNotNull() & t.startswith(p), t.substr(F.length(p) + 1, F.length(t))
    ).otherwise(t)
    return F.substring(F.regexp_replace(without_prefix, "-", ""), 1, keep)


def clean_phone_numbers(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "ticket_number", "prefix", "telephone", clean_phone("prefix", "telephone").alias("clean_telephone")
    )


TIMETABLE_PADDED_SQL = """
timetable_padded AS (
    SELECT lpad(train_number, 5, '0') AS train5, min(departure_time) AS train_time,
           try_cast(split_part(min(departure_time), ':', 1) AS INTEGER) * 3600
         + try_cast(split_part(min(departure_time), ':', 2) AS INTEGER) * 60
         + try_cast(split_part(min(departure_time), ':', 3) AS INTEGER) AS train_secs
    FROM timetable GROUP BY 1
)"""

TICKET_DATES_SQL = (
    TIMETABLE_PADDED_SQL
    + """,
ticket_dates AS (
    SELECT t.*, tt.train_time,
        CASE WHEN tt.train_secs IS NULL THEN NULL
             WHEN tt.train_secs > hour(t.departure_date) * 3600 + minute(t.departure_date) * 60 + second(t.departure_date)
             THEN CAST(t.departure_date AS DATE) - 1
             ELSE CAST(t.departure_date AS DATE) END AS train_departure_date_short,
        tt.train_secs
    FROM tickets t LEFT JOIN timetable_padded tt ON lpad(t.train_number, 5, '0') = tt.train5
)"""
)

TRAIN_SERVICE_DATES_SQL = (
    "WITH "
    + TICKET_DATES_SQL
    + """
SELECT ticket_number, departure_date,
       CAST(train_departure_date_short AS TIMESTAMP) + to_seconds(train_secs) AS train_departure_date_time,
       train_departure_date_short,
       CASE WHEN train_secs <= 18000 THEN train_departure_date_short - 1 ELSE train_departure_date_short END AS service_date
FROM ticket_dates"""
)

TICKET_KEYS_SQL = """
SELECT ticket_number,
       train_number || ' - ' || od AS train_od,
       strftime(departure_date, '%Y-%m-%d') || ' - ' || train_number || ' - ' || od AS train_key,
       substr(train_number, 1, 2) AS stretch,
       strftime(departure_date, '%H:%M') AS train_hour,
       strftime(departure_date, '%a') AS week_day,
       CAST(weekofyear(departure_date) AS INTEGER) AS week_num
FROM tickets"""

CLEAN_PHONE_NUMBERS_SQL = """
SELECT ticket_number, prefix, telephone,
       substr(replace(CASE WHEN prefix IS NOT NULL AND starts_with(telephone, prefix)
                           THEN substr(telephone, length(prefix) + 1) ELSE telephone END, '-', ''), 1, 14)
         AS clean_telephone
FROM tickets"""
