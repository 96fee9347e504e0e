"""Commercial controls: do tickets, payments, trains and lookup tables agree, and what changed since last year.

Facts are reduced to one row per ticket, train or day before they meet, and
only the fixed-size lookup tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.tickets import TICKET_DATES_SQL, pad_train, with_service_dates
from railcast.operators import mart
from railcast.operators.demand import DAILY_CTE_SQL, DATE
from railcast.operators.evaluation import join_null_safe
from railcast.sources.tables import RailTables

LEAD_DAYS = (0, 1, 2, 3, 7, 14)
CANCELLED = "Canceled Train"


def _money(amount: Column) -> Column:
    return amount.cast("decimal(38,2)")


def payment_reconciliation(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Every ticket's price next to what was paid and returned for it, with the outcome.

    Outcomes: ``no_ticket``, ``no_payment``, ``refunded`` (money went back),
    ``matched`` and ``different``.  Repeated ticket rows are one ticket; repeated
    payment rows all count.
    """
    sold = tickets.groupBy("ticket_number").agg(F.max("operation_amount").cast("decimal(18,2)").alias("ticket_amount"), F.lit(True).alias("_sold"))
    amount, nothing = F.col("operation_amount"), F.lit(0)
    settled = payments.groupBy("ticket_number").agg(
        _money(F.sum(F.greatest(amount, nothing))).alias("paid"), _money(F.sum(F.least(amount, nothing))).alias("returned")
    )
    difference = _money(F.col("paid") + F.col("returned") - F.col("ticket_amount"))
    outcome = (
        F.when(F.col("_sold").isNull(), "no_ticket").when(F.col("paid").isNull(), "no_payment")
        .when(F.col("returned") < 0, "refunded").when(F.col("difference") == 0, "matched").otherwise("different")
    )
    both = sold.join(settled, "ticket_number", "full_outer").withColumn("difference", difference)
    return both.select("ticket_number", "ticket_amount", "paid", "returned", "difference", outcome.alias("outcome"))


def booking_pace(tables: RailTables, date_from=mart.DEFAULT_FROM, date_to=mart.DEFAULT_TO, leads=LEAD_DAYS) -> DataFrame:
    """Tickets of each corridor day already bought some days before boarding, and on the comparable day a year before."""
    tickets = mart.travelled_ticket_rows(tables, date_from, date_to).select(
        "ticket_number", DATE, "departure_date", "od", F.col("train5").alias("train_number")
    )
    bought = tables.payments.groupBy("ticket_number").agg(F.min("operation_date_time").alias("bought"))
    routed = mart.with_route(tickets.join(bought, "ticket_number", "left"), tables.corridor_ods)
    counts = [
        F.struct(
            F.lit(lead).alias("lead_days"),
            F.count_if(F.col("bought") <= F.col("departure_date") - F.make_dt_interval(F.lit(lead))).alias("booked"),
        )
        for lead in leads
    ]
    days = routed.groupBy("corridor_name", DATE).agg(F.array(*counts).alias("_leads")).select("corridor_name", DATE, F.inline("_leads"))
    calendar = F.broadcast(tables.service_calendar.select(F.col("day").alias(DATE), "comparable_day"))
    before = days.select("corridor_name", F.col(DATE).alias("comparable_day"), "lead_days", F.col("booked").alias("comparable_booked"))
    paired = join_null_safe(days.join(calendar, DATE, "left"), before, ["corridor_name", "comparable_day", "lead_days"], "left")
    # a day without a comparable day has nothing to compare with, also where the join matched missing days
    return paired.select(
        "corridor_name", DATE, "lead_days", "booked", "comparable_day", "comparable_booked",
        (F.try_divide("booked", "comparable_booked") - 1).alias("change"),
    )


def _digits(train: str = "train_number") -> list[Column]:
    """The parts of a train number that tell its corridor and direction."""
    return [
        F.substring(train, 2, 1).try_cast("int").alias("digit"),
        (F.substring(train, 5, 1).try_cast("int") % 2).alias("parity"),
    ]


def _route_stations(corridor_ods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stations of every route where a leg starts, and the legs that each of its ODs covers.

    Both are as small as the corridor table.  A station's place is its distance
    to the end of the route, the longest OD that starts there.
    """
    at = F.instr("od_name", "-")
    ods = corridor_ods.filter(at > 0).select(
        F.col("digit_corridor").alias("digit"), (F.col("parity_digit") % 2).alias("parity"), F.col("od_name").alias("od"), "od_km",
        F.substring(F.col("od_name"), F.lit(1), at - 1).alias("origin"), F.substring(F.col("od_name"), at + 1, F.length("od_name")).alias("destination"),
    )
    stations = ods.groupBy("digit", "parity", F.col("origin").alias("station")).agg(F.max("od_km").alias("distance"))
    route = ["digit", "parity"]
    start = stations.withColumnsRenamed({"station": "origin", "distance": "_from"})
    end = stations.withColumnsRenamed({"station": "destination", "distance": "_to"})
    placed = ods.select(*route, "od", "origin", "destination").distinct().join(start, [*route, "origin"]).join(end, [*route, "destination"], "left")
    on_the_way = (F.col("_from") >= F.col("distance")) & (F.coalesce("_to", F.lit(0)) < F.col("distance"))
    return stations, placed.join(stations, route).filter(on_the_way).select(*route, "od", "station")


def leg_load_profile(tables: RailTables, date_from=mart.DEFAULT_FROM, date_to=mart.DEFAULT_TO) -> DataFrame:
    """Seats booked and used on the leg after every station, for each train date, train and class."""
    stations, covered = _route_stations(tables.corridor_ods)
    counted = mart.travelled_ticket_rows(tables, date_from, date_to).filter(F.col("profile") != "Infant").groupBy(
        DATE, F.col("train5").alias("train_number"), "class", "od"
    ).agg(F.count(F.lit(1)).alias("booked"), F.count("validating_time").alias("boarded"))
    legs = counted.select("*", *_digits()).join(F.broadcast(covered), ["digit", "parity", "od"]).groupBy(
        DATE, "train_number", "class", "station"
    ).agg(F.sum("booked").alias("booked"), F.sum("boarded").alias("boarded"))
    trains = mart.offer_by_class(mart.train_offer(tables, date_from, date_to)).groupBy(DATE, "train_number", "class").agg(
        F.max("composition").alias("composition")
    )
    every = trains.select("*", *_digits()).join(F.broadcast(stations), ["digit", "parity"])
    seats = mart.class_seats(F.col("composition"))
    return every.join(legs, [DATE, "train_number", "class", "station"], "left").select(
        DATE, "train_number", "class", "station", F.coalesce("booked", F.lit(0)).alias("booked"), F.coalesce("boarded", F.lit(0)).alias("boarded"),
        seats.alias("available_seats"), F.try_divide(F.coalesce("booked", F.lit(0)).cast("double"), seats.cast("double")).alias("load_factor"),
    )


def cancelled_trains(tickets: DataFrame, payments: DataFrame, timetable: DataFrame) -> DataFrame:
    """Passengers of every cancelled train, what they had paid, what they got back, and how many still wait."""
    held = with_service_dates(tickets.filter(F.col("compensation_type") == CANCELLED), timetable).groupBy(
        DATE, pad_train("train_number").alias("train_number"), "ticket_number"
    ).agg(F.max(F.expr(mart.PAID_SQL)).alias("paid"))
    refunds = payments.filter(F.col("compensation_status") == "Refunded").groupBy("ticket_number").agg((-F.sum(F.expr(mart.PAID_SQL))).alias("refunded"))
    return held.join(refunds, "ticket_number", "left").groupBy(DATE, "train_number").agg(
        F.count(F.lit(1)).alias("tickets"),
        _money(F.sum("paid")).alias("paid"),
        _money(F.coalesce(F.sum("refunded"), F.lit(0))).alias("refunded"),
        F.count_if(F.col("refunded").isNull()).alias("waiting_tickets"),
    )


def _known(table: DataFrame, flag: str, **columns: str | Column) -> DataFrame:
    """Distinct keys of a lookup table under new names, with a column that tells a match."""
    keys = table.select(*((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items())).distinct()
    return F.broadcast(keys.withColumn(flag, F.lit(True)))


def lookup_gaps(tables: RailTables) -> DataFrame:
    """Values of tickets and payments that a lookup table lacks, with the number of tickets concerned.

    Parts of a value are joined by `` | ``; values with a missing part are no gap.
    """
    dated = with_service_dates(
        tables.tickets.select("ticket_number", "departure_date", "train_number", "tariff", "profile", "class", "od"), tables.timetable
    ).withColumn("train_number", pad_train("train_number")).select("*", *_digits())
    fares = tables.fare_prices.filter(F.col("price_set") == "A").groupBy("class", "od", "price_level").agg(
        F.collect_list(F.struct("trip_date_from", "trip_date_to")).alias("_fares")
    )
    ods = tables.corridor_ods
    rows = (
        dated.join(F.broadcast(tables.tariffs.select("tariff", "price_level", F.lit(True).alias("_tariff"))), "tariff", "left")
        .join(_known(tables.passenger_profiles, "_profile", **{"profile": "profile", "class": "class"}), ["profile", "class"], "left")
        .join(_known(tables.service_calendar, "_day", **{DATE: "day"}), DATE, "left")
        .join(_known(ods, "_od", digit="digit_corridor", parity=F.col("parity_digit") % 2, od="od_name"), ["digit", "parity", "od"], "left")
        .join(F.broadcast(fares), ["class", "od", "price_level"], "left")
    )
    day = F.col(DATE)
    priced = F.coalesce(F.exists("_fares", lambda fare: day.between(fare["trip_date_from"], fare["trip_date_to"])), F.lit(False))

    def gap(lookup: str, missing: Column, *parts: str | Column) -> Column:
        parts = [F.col(part) if isinstance(part, str) else part for part in parts]
        value = parts[0].cast("string")
        for part in parts[1:]:
            value = F.concat(value, F.lit(" | "), part)
        return F.struct(F.lit(lookup).alias("lookup"), F.when(missing, value).alias("value"))

    gaps = F.array(
        gap("timetable", F.col("train_time").isNull(), "train_number"),
        gap("tariffs", F.col("_tariff").isNull(), "tariff"),
        gap("passenger_profiles", F.col("_profile").isNull(), "profile", "class"),
        gap("service_calendar", F.col("_day").isNull(), DATE),
        gap("corridor_ods", F.col("_od").isNull(), "train_number", "od"),
        gap("fare_prices", day.isNotNull() & F.col("price_level").isin(*mart.PRICE_LEVELS) & ~priced, "class", "od", "price_level"),
    )
    of_tickets = rows.select("ticket_number", F.inline(F.filter(gaps, lambda one: one["value"].isNotNull())))
    documents = tables.payments.join(_known(tables.residency_rules, "_rule", document_type="document_type"), "document_type", "left_anti")
    of_payments = documents.filter(F.col("document_type").isNotNull()).select(
        "ticket_number", F.lit("residency_rules").alias("lookup"), F.col("document_type").alias("value")
    )
    return of_tickets.unionByName(of_payments).groupBy("lookup", "value").agg(F.count_distinct("ticket_number").alias("tickets"))


def revenue_change_drivers(daily: DataFrame, service_calendar: DataFrame) -> DataFrame:
    """Each week's revenue against the comparable days a year before, split into passengers and fares.

    The passenger effect values the change in passengers at last year's revenue
    per passenger; the fare effect is the rest.
    """
    calendar = F.broadcast(service_calendar.select(F.col("day").alias(DATE), "comparable_day"))
    days = daily.filter("passengers is not null and revenue is not null")
    before = days.select(
        "corridor_name", F.col(DATE).alias("comparable_day"), F.col("passengers").alias("comparable_passengers"), F.col("revenue").alias("comparable_revenue")
    )
    pairs = join_null_safe(days.join(calendar, DATE), before, ["corridor_name", "comparable_day"])
    weeks = pairs.groupBy("corridor_name", "train_year", "train_week_num").agg(
        F.count(F.lit(1)).alias("days"),
        *(F.sum(name).alias(name) for name in ("passengers", "comparable_passengers")),
        *(_money(F.sum(name)).alias(name) for name in ("revenue", "comparable_revenue")),
    )
    fare = F.try_divide(F.col("comparable_revenue").cast("double"), F.col("comparable_passengers").cast("double"))
    return weeks.select(
        "*", _money(F.col("revenue") - F.col("comparable_revenue")).alias("revenue_change"),
        ((F.col("passengers") - F.col("comparable_passengers")) * fare).alias("passenger_effect"),
        (F.col("revenue").cast("double") - F.col("passengers") * fare).alias("fare_effect"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# --------------------------------------------------------------------------

PAYMENT_RECONCILIATION_SQL = """
WITH t AS (SELECT ticket_number, max(operation_amount) AS ticket_amount FROM tickets GROUP BY 1),
p AS (
    SELECT ticket_number, coalesce(sum(operation_amount) FILTER (WHERE operation_amount > 0), 0) AS paid,
           coalesce(sum(operation_amount) FILTER (WHERE operation_amount < 0), 0) AS returned
    FROM payments GROUP BY 1
)
SELECT ticket_number, ticket_amount, paid, returned, paid + returned - ticket_amount AS difference,
       CASE WHEN t.ticket_amount IS NULL THEN 'no_ticket' WHEN paid IS NULL THEN 'no_payment' WHEN returned < 0 THEN 'refunded'
            WHEN paid + returned = ticket_amount THEN 'matched' ELSE 'different' END AS outcome
FROM t FULL JOIN p USING (ticket_number)"""

BOOKING_PACE_SQL = "WITH " + mart.MART_CTE_SQL + """,
bought AS (SELECT ticket_number, min(operation_date_time) AS bought FROM payments GROUP BY 1),
pace AS (
    SELECT r.corridor_name, t.train_departure_date_short, CAST(l.lead AS INTEGER) AS lead_days,
           count(*) FILTER (WHERE b.bought <= t.departure_date - to_days(CAST(l.lead AS INTEGER))) AS booked
    FROM travelled t LEFT JOIN bought b USING (ticket_number)
    LEFT JOIN routes r ON try_cast(substr(t.train5, 2, 1) AS INTEGER) = r.digit_corridor
                      AND try_cast(substr(t.train5, 5, 1) AS INTEGER) % 2 = r.parity
    CROSS JOIN (VALUES (0), (1), (2), (3), (7), (14)) l(lead)
    GROUP BY 1, 2, 3
)
SELECT p.*, c.comparable_day, q.booked AS comparable_booked,
       CASE WHEN q.booked > 0 THEN CAST(p.booked AS DOUBLE) / q.booked - 1 END AS change
FROM pace p LEFT JOIN service_calendar c ON c.day = p.train_departure_date_short
LEFT JOIN pace q ON q.corridor_name IS NOT DISTINCT FROM p.corridor_name AND q.lead_days = p.lead_days
                AND q.train_departure_date_short = c.comparable_day"""

LEG_LOAD_PROFILE_SQL = "WITH " + mart.MART_CTE_SQL + """,
ods AS (
    SELECT digit_corridor AS digit, parity_digit % 2 AS parity, od_name, max(od_km) AS km, split_part(od_name, '-', 1) AS origin,
           substr(od_name, instr(od_name, '-') + 1) AS destination
    FROM corridor_ods WHERE instr(od_name, '-') > 0 GROUP BY ALL
),
stations AS (SELECT digit, parity, origin AS station, max(km) AS distance FROM ods GROUP BY 1, 2, 3),
trains AS (
    SELECT train_departure_date_short, train_number, class, try_cast(substr(train_number, 2, 1) AS INTEGER) AS digit,
           try_cast(substr(train_number, 5, 1) AS INTEGER) % 2 AS parity,
           max(composition) * CASE class WHEN 'Economy' THEN 304 ELSE 113 END AS seats
    FROM offer_class GROUP BY 1, 2, 3, 4, 5
),
placed AS (
    SELECT t.train_departure_date_short, t.train5 AS train_number, t.class, t.validating_time, a.distance AS from_km,
           coalesce(b.distance, 0) AS to_km
    FROM travelled t
    JOIN ods o ON o.od_name = t.od AND o.digit = try_cast(substr(t.train5, 2, 1) AS INTEGER)
              AND o.parity = try_cast(substr(t.train5, 5, 1) AS INTEGER) % 2
    JOIN stations a ON a.digit = o.digit AND a.parity = o.parity AND a.station = o.origin
    LEFT JOIN stations b ON b.digit = o.digit AND b.parity = o.parity AND b.station = o.destination
    WHERE t.profile <> 'Infant'
)
SELECT r.train_departure_date_short, r.train_number, r.class, s.station, count(p.from_km) AS booked,
       count(p.validating_time) AS boarded, CAST(r.seats AS INTEGER) AS available_seats,
       CASE WHEN r.seats > 0 THEN CAST(count(p.from_km) AS DOUBLE) / r.seats END AS load_factor
FROM trains r JOIN stations s ON s.digit = r.digit AND s.parity = r.parity
LEFT JOIN placed p ON p.train_departure_date_short = r.train_departure_date_short AND p.train_number = r.train_number
                  AND p.class = r.class AND p.from_km >= s.distance AND p.to_km < s.distance
GROUP BY r.train_departure_date_short, r.train_number, r.class, s.station, r.seats"""

CANCELLED_TRAINS_SQL = "WITH " + TICKET_DATES_SQL + """,
held AS (
    SELECT train_departure_date_short, lpad(train_number, 5, '0') AS train_number, ticket_number,
           max(base_price + management_fee + payment_fee) AS paid
    FROM ticket_dates WHERE compensation_type = 'Canceled Train' GROUP BY 1, 2, 3
),
refunds AS (
    SELECT ticket_number, -sum(base_price + management_fee + payment_fee) AS refunded
    FROM payments WHERE compensation_status = 'Refunded' GROUP BY 1
)
SELECT train_departure_date_short, train_number, count(*) AS tickets, sum(paid) AS paid, coalesce(sum(refunded), 0) AS refunded,
       count(*) FILTER (WHERE refunded IS NULL) AS waiting_tickets
FROM held LEFT JOIN refunds USING (ticket_number) GROUP BY 1, 2"""

LOOKUP_GAPS_SQL = "WITH " + TICKET_DATES_SQL + """,
t AS (SELECT d.*, lpad(d.train_number, 5, '0') AS train, f.price_level FROM ticket_dates d LEFT JOIN tariffs f USING (tariff)),
gaps AS (
    SELECT 'timetable' AS lookup, train AS value, ticket_number FROM t
    WHERE train NOT IN (SELECT lpad(train_number, 5, '0') FROM timetable)
    UNION ALL SELECT 'tariffs', tariff, ticket_number FROM t WHERE tariff NOT IN (SELECT tariff FROM tariffs)
    UNION ALL SELECT 'passenger_profiles', profile || ' | ' || class, ticket_number FROM t
    WHERE NOT EXISTS (SELECT 1 FROM passenger_profiles p WHERE p.profile = t.profile AND p.class = t.class)
    UNION ALL SELECT 'service_calendar', CAST(train_departure_date_short AS VARCHAR), ticket_number FROM t
    WHERE NOT EXISTS (SELECT 1 FROM service_calendar c WHERE c.day = t.train_departure_date_short)
    UNION ALL SELECT 'corridor_ods', train || ' | ' || od, ticket_number FROM t
    WHERE NOT EXISTS (SELECT 1 FROM corridor_ods o WHERE o.od_name = t.od AND CAST(o.digit_corridor AS VARCHAR) = substr(train, 2, 1)
                      AND o.parity_digit % 2 = try_cast(substr(train, 5, 1) AS INTEGER) % 2)
    UNION ALL SELECT 'fare_prices', class || ' | ' || od || ' | ' || price_level, ticket_number FROM t
    WHERE train_departure_date_short IS NOT NULL AND price_level IN ('Minimum', 'Intermediate', 'Maximum')
      AND NOT EXISTS (SELECT 1 FROM fare_prices p WHERE p.price_set = 'A' AND p.class = t.class AND p.od = t.od
                      AND p.price_level = t.price_level AND t.train_departure_date_short BETWEEN p.trip_date_from AND p.trip_date_to)
    UNION ALL SELECT 'residency_rules', document_type, ticket_number FROM payments
    WHERE document_type NOT IN (SELECT document_type FROM residency_rules)
)
SELECT lookup, value, count(DISTINCT ticket_number) AS tickets FROM gaps WHERE value IS NOT NULL GROUP BY 1, 2"""

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + DAILY_CTE_SQL + """,
weeks AS (
    SELECT a.corridor_name, a.train_year, a.train_week_num, count(*) AS days, sum(a.passengers) AS passengers,
           sum(b.passengers) AS comparable_passengers, sum(a.revenue) AS revenue, sum(b.revenue) AS comparable_revenue
    FROM daily a JOIN service_calendar c ON c.day = a.train_departure_date_short
    JOIN daily b ON b.corridor_name IS NOT DISTINCT FROM a.corridor_name AND b.train_departure_date_short = c.comparable_day
    WHERE a.passengers + b.passengers + a.revenue + b.revenue IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, revenue - comparable_revenue AS revenue_change,
       (passengers - comparable_passengers) * (CAST(comparable_revenue AS DOUBLE) / nullif(comparable_passengers, 0)) AS passenger_effect,
       CAST(revenue AS DOUBLE) - passengers * (CAST(comparable_revenue AS DOUBLE) / nullif(comparable_passengers, 0)) AS fare_effect
FROM weeks"""
