"""The train-by-class metrics mart.

Tickets, payments, fares, compositions and occupancy snapshots are reduced,
per train date, train and class, to occupancy, revenue by fare level,
capacity, passenger segments, purchase lead times and quotas.

The plan is one lazy DataFrame.  Fact tables are aggregated to their group
grain before any join (tickets per ticket, payments per ticket leg, both to
train x class x OD), so the joins after that work on group-level rows only.
The fixed dimensions (tariffs, fare prices, profiles, residency rules,
corridors, calendar) are broadcast; growing tables are left to adaptive
execution, which broadcasts them only when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.tickets import TICKET_DATES_SQL, pad_train, padded_timetable, with_service_dates
from railcast.sources.tables import RailTables

DEFAULT_FROM = dt.date(2023, 1, 1)
DEFAULT_TO = dt.date(2024, 12, 31)

CLASSES = ("Economy", "Business")
# Seats per coupled train set, by class.
SEATS_PER_SET = {"Economy": 304, "Business": 113}
PRICE_LEVELS = ("Minimum", "Intermediate", "Maximum")
# Passenger profiles, sales channels and nationalities counted in the mart,
# with the mart column each value feeds.
PROFILE_COLUMNS = {
    "Adult": "tickets_adult",
    "Children": "tickets_children",
    "Infant": "tickets_infant",
    "Carer Adult": "tickets_carer_adult",
    "Carer Children": "tickets_carer_children",
    "PRM Adult": "tickets_prm_adult",
    "PRM Children": "tickets_prm_children",
}
CHANNEL_COLUMNS = {
    "APP_A": "tickets_app_android",
    "APP_I": "tickets_app_ios",
    "CCS": "tickets_app_ccs",
    "CRM": "tickets_app_crm",
    "OTA": "tickets_app_ota",
    "TOM": "tickets_app_tom",
    "TVM": "tickets_app_tvm",
    "WEB": "tickets_app_web",
}
NATIONALITY_COLUMNS = {
    "SA": "tickets_saudi",
    "EG": "tickets_egyptian",
    "PK": "tickets_pakistani",
    "IN": "tickets_indian",
    "YE": "tickets_yemeni",
    "ID": "tickets_indonesian",
    "JO": "tickets_jordanian",
    "US": "tickets_USA",
    "GB": "tickets_britain",
}
SEGMENT_DIMENSIONS = {
    "profile": PROFILE_COLUMNS,
    "sales_channel": CHANNEL_COLUMNS,
    "nationality": NATIONALITY_COLUMNS,
}
# Purchase lead-time buckets: (label, lower bound in hours inclusive, upper bound exclusive).
LEAD_TIME_BUCKETS = (
    ("lt_1h", None, 1),
    ("1_6h", 1, 6),
    ("6_12h", 6, 12),
    ("12_24h", 12, 24),
    ("24_48h", 24, 48),
    ("48_72h", 48, 72),
    ("72h_1w", 72, 168),
    ("1_2w", 168, 336),
    ("gt_2w", 336, None),
)
LEAD_TIME_COLUMNS = {
    "lt_1h": "tickets_less_one_hour",
    "1_6h": "tickets_between_1_and_6_hours",
    "6_12h": "tickets_between_6_and_12_hours",
    "12_24h": "tickets_between_12_and_24_hours",
    "24_48h": "tickets_between_24_and_48_hours",
    "48_72h": "tickets_between_48_and_72_hours",
    "72h_1w": "tickets_between_72_hours_and_1_week",
    "no_operation": "tickets_without_operation_date_time",
    "1_2w": "tickets_between_1_and_2_weeks",
    "gt_2w": "tickets_more_than_2_weeks",
}

GROUP_KEYS = ("train_departure_date_short", "train_number", "class", "od")

# Ticket columns the mart reads; a ticket's kept row is the first in this order.
TICKET_ORDER_COLUMNS = (
    "departure_date",
    "train_number",
    "od",
    "class",
    "tariff",
    "profile",
    "base_price",
    "management_fee",
    "payment_fee",
    "penalty_tariff",
    "groupyn",
    "nationality",
    "sales_channel",
    "validating_time",
    "compensation_type",
)


def _date(value) -> Column:
    return F.lit(value).cast("date")


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


# --------------------------------------------------------------------------
# Tickets
# --------------------------------------------------------------------------


def boarding_window(tickets: DataFrame, date_from, date_to) -> DataFrame:
    """Tickets boarding from ``date_from`` to the day after ``date_to``.

    A ticket boards on its train's date or the day after, so this bound on
    the stored column is exact for train dates in the range, and it reaches
    the Parquet scan (row-group skipping, partition pruning on day-partitioned
    tables) where a bound on the derived train date could not.
    """
    start = F.lit(date_from).cast("date").cast("timestamp_ntz")
    stop = F.date_add(F.lit(date_to).cast("date"), 2).cast("timestamp_ntz")
    return tickets.filter((F.col("departure_date") >= start) & (F.col("departure_date") < stop))


def travelled_ticket_rows(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """One travelled row per ticket with fare level, promo flag, standard price and discount.

    Keeps tickets whose train date is in the inclusive range and whose
    compensation type is not ``Canceled Train`` (NULL kept).  Repeated rows of
    one ticket are collapsed to one, and the standard price is the largest
    set-``A`` fare valid on the train date.  The fare join happens before the
    collapse, so the whole step is one shuffle on ``ticket_number``; the
    window keeps one row per ticket with a partial top-1 before the shuffle.
    """
    tickets = boarding_window(tables.tickets, date_from, date_to).select(*TICKET_ORDER_COLUMNS, "ticket_number")
    dated = with_service_dates(tickets, tables.timetable).filter(
        F.col("train_departure_date_short").between(_date(date_from), _date(date_to))
        & ~F.col("compensation_type").eqNullSafe(F.lit("Canceled Train"))
    )
    tariffs = F.broadcast(tables.tariffs.select("tariff", "price_level", "promo_price"))
    with_fare = dated.join(tariffs, "tariff", "left").withColumn(
        "promo_price", F.coalesce("promo_price", F.lit("N"))
    )
    prices = F.broadcast(
        tables.fare_prices.filter(F.col("price_set") == "A").select(
            F.col("class").alias("_p_class"),
            F.col("od").alias("_p_od"),
            F.col("price_level").alias("_p_level"),
            "trip_date_from",
            "trip_date_to",
            F.col("price").alias("standard_price"),
        )
    )
    priced = with_fare.join(
        prices,
        (F.col("class") == F.col("_p_class"))
        & (F.col("od") == F.col("_p_od"))
        & (F.col("price_level") == F.col("_p_level"))
        & F.col("train_departure_date_short").between(F.col("trip_date_from"), F.col("trip_date_to")),
        "left",
    ).drop("_p_class", "_p_od", "_p_level", "trip_date_from", "trip_date_to")
    order = [F.col(c).asc_nulls_first() for c in TICKET_ORDER_COLUMNS] + [F.col("standard_price").desc_nulls_last()]
    ranked = priced.withColumn("_rn", F.row_number().over(Window.partitionBy("ticket_number").orderBy(*order)))
    one = ranked.filter(F.col("_rn") == 1).drop("_rn")
    profiles = F.broadcast(
        tables.passenger_profiles.select(
            F.col("profile").alias("_pp_profile"), F.col("class").alias("_pp_class"), "discount"
        )
    )
    return (
        one.join(
            profiles,
            (F.col("profile") == F.col("_pp_profile")) & (F.col("class") == F.col("_pp_class")),
            "left",
        )
        .drop("_pp_profile", "_pp_class")
        .withColumn("groupyn", F.coalesce("groupyn", F.lit("No")))
        .withColumn("train5", pad_train("train_number"))
    )


def travelled_tickets(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return travelled_ticket_rows(tables, date_from, date_to).select(
        "ticket_number",
        "train_departure_date_short",
        "class",
        "od",
        "price_level",
        "promo_price",
        "standard_price",
        "discount",
        "base_price",
        "groupyn",
    )


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------


def payment_summary(tables: RailTables, date_from=None, date_to=None) -> DataFrame:
    """Per ticket leg and residency: first operation time and refunded amount.

    Residency comes from the document type (unlisted or NULL types are not
    resident).  When a date range is given it bounds the legs' departure
    dates, which is exact for the mart: an OD departs on the train's date or
    the day after.  The aggregate runs partial-then-final, so payments are
    combined map-side before the shuffle.
    """
    pay = tables.payments
    if date_from is not None:
        pay = pay.filter(F.to_date("departure_date_time") >= _date(date_from))
    if date_to is not None:
        pay = pay.filter(F.to_date("departure_date_time") <= F.date_add(_date(date_to), 1))
    residency = F.broadcast(
        tables.residency_rules.select(F.col("document_type").alias("_doc"), F.col("residency").alias("_res"))
    )
    with_res = pay.join(residency, F.col("document_type") == F.col("_doc"), "left").withColumn(
        "residency", F.coalesce("_res", F.lit("Not Resident"))
    )
    refunded = F.col("compensation_status") == "Refunded"
    return with_res.groupBy(
        F.to_date("departure_date_time").alias("od_departure_date_short"),
        "train_number",
        "od",
        "class",
        "ticket_number",
        "residency",
    ).agg(
        F.min("operation_date_time").alias("operation_date_time"),
        _sum_if(refunded, F.col("base_price") + F.col("management_fee") + F.col("payment_fee"))
        .cast("decimal(18,2)")
        .alias("amount_compensated"),
    )


def ticket_legs(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Travelled tickets joined to their payment legs (a two-residency ticket gives two rows).

    Payment legs are gathered per ticket leg into a short array (one entry
    per residency, so bounded by a ticket's own operations) and exploded
    after the join; ``_first_leg`` marks one row per ticket so per-ticket
    measures can be summed in the same pass as per-leg ones.
    """
    tickets = travelled_ticket_rows(tables, date_from, date_to).withColumn(
        "od_departure_date_short", F.to_date("departure_date")
    )
    leg_keys = ["ticket_number", "od_departure_date_short", "train_number", "od", "class"]
    legs = payment_summary(tables, date_from, date_to).groupBy(*leg_keys).agg(
        F.collect_list(F.struct("residency", "operation_date_time", "amount_compensated")).alias("_legs")
    )
    joined = tickets.join(legs, leg_keys, "left_outer")
    exploded = joined.select("*", F.posexplode_outer("_legs").alias("_leg_idx", "_leg"))
    return exploded.select(
        *[c for c in joined.columns if c != "_legs"],
        F.col("_leg.residency").alias("residency"),
        F.col("_leg.operation_date_time").alias("operation_date_time"),
        F.col("_leg.amount_compensated").alias("amount_compensated"),
        (F.col("_leg_idx").isNull() | (F.col("_leg_idx") == 0)).alias("_first_leg"),
    )


# --------------------------------------------------------------------------
# OD-level aggregates (train date x padded train x class x OD)
# --------------------------------------------------------------------------


def _od_group(df: DataFrame):
    return df.groupBy("train_departure_date_short", F.col("train5").alias("train_number"), "class", "od")


def _agg(sql: str) -> Column:
    """One aggregate from a Spark SQL expression: a single call builds the whole expression tree."""
    return F.expr(sql)


def _count_sql(cond: str, name: str) -> Column:
    return _agg(f"count(CASE WHEN {cond} THEN 1 END) AS `{name}`")


NOT_INFANT_SQL = "coalesce(profile <> 'Infant', false)"


def _occupancy_aggs() -> list[Column]:
    return [
        _agg("count(1) AS occupancy"),
        _count_sql(NOT_INFANT_SQL, "occupancy_without_infants"),
        _count_sql("validating_time IS NULL", "no_shown"),
        _count_sql("residency = 'Resident'", "residents"),
        _count_sql("residency <> 'Resident'", "non_residents"),
        _count_sql("groupyn = 'Yes' AND sales_channel <> 'OTA'", "groups"),
        _count_sql(f"coalesce(groupyn <> 'Yes', false) OR (coalesce(sales_channel = 'OTA', false) AND {NOT_INFANT_SQL})",
                   "individuals"),
    ]


# Hours between two naive timestamps, whatever the session's time zone.
LEAD_HOURS_SQL = ("(datediff(CAST(departure_date AS DATE), CAST(operation_date_time AS DATE)) * 24.0"
                  " + hour(departure_date) - hour(operation_date_time)"
                  " + (minute(departure_date) - minute(operation_date_time)) / 60.0"
                  " + (second(departure_date) - second(operation_date_time)) / 3600.0)")


def _lead_bucket_sql() -> str:
    parts = ["CASE WHEN operation_date_time IS NULL THEN 'no_operation'"]
    for label, lo, hi in LEAD_TIME_BUCKETS:
        conds = []
        if lo is not None:
            conds.append(f"{LEAD_HOURS_SQL} >= {lo}")
        if hi is not None:
            conds.append(f"{LEAD_HOURS_SQL} < {hi}")
        parts.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return " ".join(parts) + " END"


def _lead_bucket() -> Column:
    return F.expr(_lead_bucket_sql())


def od_occupancy_counts(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return _od_group(ticket_legs(tables, date_from, date_to)).agg(*_occupancy_aggs())


def lead_time_buckets(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    legs = ticket_legs(tables, date_from, date_to).withColumn("bucket", _lead_bucket())
    return legs.groupBy(
        "train_departure_date_short", F.col("train5").alias("train_number"), "class", "od", "bucket"
    ).agg(F.count(F.lit(1)).alias("tickets"))


def _only(only: str | None) -> str:
    return "true" if only is None else only


def _fare_level_aggs(only: str | None = None) -> list[Column]:
    only = _only(only)
    out = []
    for level in PRICE_LEVELS:
        base = f"price_level = '{level}'"
        out.append(_count_sql(f"{base} AND NOT (promo_price = 'Y') AND {only}", f"{level.lower()}_tickets"))
        out.append(_count_sql(f"{base} AND promo_price = 'Y' AND {only}", f"{level.lower()}_tickets_promo"))
    return out


NO_LEVEL_SQL = "(price_level IS NULL OR price_level NOT IN ('Minimum', 'Intermediate', 'Maximum'))"
PAID_SQL = "(base_price + management_fee + payment_fee)"
STANDARD_VALUE_SQL = (
    "CASE WHEN standard_price * discount IS NULL THEN NULL "
    "ELSE (CASE WHEN standard_price * discount >= base_price THEN standard_price * discount ELSE base_price END)"
    " + (management_fee + payment_fee) END"
)


def _no_level() -> Column:
    return F.expr(NO_LEVEL_SQL)


def _paid() -> Column:
    return F.expr(PAID_SQL)


def _standard_value() -> Column:
    """Per-ticket revenue without promotion: max(standard x discount, paid base) + fees; NULL without a standard price."""
    return F.expr(STANDARD_VALUE_SQL)


def _sum_sql(cond: str, value: str, cast: str, name: str) -> Column:
    return _agg(f"CAST(sum(CASE WHEN {cond} THEN {value} END) AS {cast}) AS `{name}`")


def _revenue_aggs(only: str | None = None) -> list[Column]:
    only = _only(only)
    out = [
        _sum_sql(only, "base_price", "decimal(28,2)", "base_price"),
        _sum_sql(only, "management_fee + payment_fee", "decimal(28,2)", "fees"),
        _sum_sql(only, "penalty_tariff", "decimal(28,2)", "penalties"),
    ]
    for level in PRICE_LEVELS:
        out.append(_sum_sql(f"price_level = '{level}' AND {only}", PAID_SQL, "decimal(28,2)", f"{level.lower()}_revenue"))
    out.append(_sum_sql(f"{NO_LEVEL_SQL} AND {only}", PAID_SQL, "decimal(28,2)", "no_level_revenue"))
    return out


def _standard_aggs(only: str | None = None) -> list[Column]:
    only = _only(only)
    out = []
    for level in PRICE_LEVELS:
        out.append(_sum_sql(f"price_level = '{level}' AND {only}", f"({STANDARD_VALUE_SQL})", "decimal(38,4)",
                            f"{level.lower()}_standard_price"))
    out.append(_sum_sql(f"{NO_LEVEL_SQL} AND {only}", f"coalesce({STANDARD_VALUE_SQL}, {PAID_SQL})", "decimal(38,4)",
                        "no_level_standard_price"))
    return out


def _segment_aggs(only: str | None = None) -> list[Column]:
    only = _only(only)
    out = []
    for dim, mapping in SEGMENT_DIMENSIONS.items():
        for value, name in mapping.items():
            out.append(_count_sql(f"{dim} = '{value}' AND {only}", name))
    return out


def fare_level_counts(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return _od_group(travelled_ticket_rows(tables, date_from, date_to)).agg(*_fare_level_aggs())


def revenue_by_level(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return _od_group(travelled_ticket_rows(tables, date_from, date_to)).agg(*_revenue_aggs())


def standard_revenue(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return _od_group(travelled_ticket_rows(tables, date_from, date_to)).agg(*_standard_aggs())


def segment_counts(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Ticket counts per profile, channel and nationality, in long form (zeros included)."""
    wide = _od_group(travelled_ticket_rows(tables, date_from, date_to)).agg(*_segment_aggs())
    parts = []
    for dim, mapping in SEGMENT_DIMENSIONS.items():
        for value, name in mapping.items():
            parts.append(F.struct(F.lit(dim).alias("dimension"), F.lit(value).alias("value"), F.col(name).alias("tickets")))
    return wide.select(*GROUP_KEYS, F.inline(F.array(*parts)))


def od_ticket_metrics(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """All OD-level measures of the mart in one aggregate over the ticket legs.

    Per-leg measures (occupancy, residency, lead times, refunds) count every
    leg; per-ticket measures (fare levels, revenue, segments) count only each
    ticket's first leg.  One scan of each fact table, one shuffle to the OD
    grain, with partial aggregation before it.
    """
    legs = ticket_legs(tables, date_from, date_to).withColumn("_bucket", _lead_bucket())
    first = "_first_leg"
    return _od_group(legs).agg(
        *_occupancy_aggs(),
        _agg("sum(amount_compensated) AS amount_compensated"),
        *[_count_sql(f"_bucket = '{label}'", name) for label, name in LEAD_TIME_COLUMNS.items()],
        *_fare_level_aggs(first), *_revenue_aggs(first), *_standard_aggs(first), *_segment_aggs(first),
    )


# --------------------------------------------------------------------------
# Offer, route and calendar
# --------------------------------------------------------------------------


def train_offer(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Sold train ODs full-joined to the largest composition per train run.

    Keeps trains that sold nothing (NULL od) and trains with no composition
    (NULL train_time and composition).  Carries each OD's own departure date.
    """
    sold = (
        with_service_dates(
            boarding_window(tables.tickets, date_from, date_to).select("departure_date", "train_number", "od"),
            tables.timetable,
        )
        .filter(F.col("train_departure_date_short").between(_date(date_from), _date(date_to)))
        .select(
            "train_departure_date_short",
            pad_train("train_number").alias("train_number"),
            "od",
            F.to_date("departure_date").alias("od_departure_date_short"),
        )
        .distinct()
    )
    comp = (
        tables.compositions.filter(F.col("train_date").between(_date(date_from), _date(date_to)))
        .groupBy(
            F.col("train_date").alias("train_departure_date_short"),
            pad_train("train_number").alias("train_number"),
            "train_time",
        )
        .agg(F.max("composition").alias("composition"))
    )
    return sold.join(comp, ["train_departure_date_short", "train_number"], "full_outer")


def offer_by_class(offer: DataFrame) -> DataFrame:
    """One offer row per class (every train offers both classes)."""
    return offer.withColumn("class", F.explode(F.array(*[F.lit(c) for c in CLASSES])))


def train_offer_by_class(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return (
        offer_by_class(train_offer(tables, date_from, date_to))
        .select("train_departure_date_short", "train_number", "train_time", "od", "class", "composition")
        .distinct()
    )


def corridor_routes(corridor_ods: DataFrame) -> DataFrame:
    """Corridor and direction per (corridor digit, parity), with the route's longest OD."""
    return corridor_ods.groupBy("digit_corridor", (F.col("parity_digit") % 2).alias("parity")).agg(
        F.max("corridor_name").alias("corridor_name"),
        F.max("direction").alias("direction"),
        F.max("od_km").alias("route_km"),
    )


def with_route(df: DataFrame, corridor_ods: DataFrame) -> DataFrame:
    """Digit 2 of the train number is the corridor; the parity of digit 5 the direction."""
    digit = F.substring("train_number", 2, 1).try_cast("int")
    parity = F.substring("train_number", 5, 1).try_cast("int") % 2
    routes = F.broadcast(corridor_routes(corridor_ods))
    ods = F.broadcast(
        corridor_ods.groupBy(
            F.col("digit_corridor").alias("_d"), (F.col("parity_digit") % 2).alias("_p"), F.col("od_name").alias("_od")
        ).agg(F.max("od_km").alias("od_km"))
    )
    keyed = df.withColumn("_digit", digit).withColumn("_parity", parity)
    with_corridor = keyed.join(
        routes,
        (F.col("_digit") == F.col("digit_corridor")) & (F.col("_parity") == F.col("parity")),
        "left",
    ).drop("digit_corridor", "parity")
    return with_corridor.join(
        ods,
        (F.col("_digit") == F.col("_d")) & (F.col("_parity") == F.col("_p")) & (F.col("od") == F.col("_od")),
        "left",
    ).drop("_d", "_p", "_od", "_digit", "_parity")


def route_attributes(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    offer = train_offer(tables, date_from, date_to).select("train_departure_date_short", "train_number", "od").distinct()
    return with_route(offer, tables.corridor_ods).select(
        "train_departure_date_short", "train_number", "od", "corridor_name", "direction", "route_km", "od_km"
    )


def with_calendar(df: DataFrame, service_calendar: DataFrame, date_col: str = "train_departure_date_short") -> DataFrame:
    """Business week, year, comparable day and day category of a date (defaults 0, 0, NULL, 'No info')."""
    cal = F.broadcast(
        service_calendar.select(
            F.col("day").alias("_day"),
            F.col("week_num").alias("_week"),
            F.col("week_year").alias("_year"),
            F.col("comparable_day"),
            F.col("category").alias("_cat"),
        )
    )
    return (
        df.join(cal, F.col(date_col) == F.col("_day"), "left")
        .withColumn("train_week_num", F.coalesce("_week", F.lit(0)))
        .withColumn("train_year", F.coalesce("_year", F.lit(0)))
        .withColumn("day_category", F.coalesce("_cat", F.lit("No info")))
        .drop("_day", "_week", "_year", "_cat")
    )


def calendar_attributes(tables: RailTables) -> DataFrame:
    dates = (
        with_service_dates(tables.tickets.select("departure_date", "train_number"), tables.timetable)
        .select("train_departure_date_short")
        .filter(F.col("train_departure_date_short").isNotNull())
        .distinct()
    )
    return with_calendar(dates, tables.service_calendar).select(
        "train_departure_date_short", "train_week_num", "train_year", "comparable_day", "day_category"
    )


# --------------------------------------------------------------------------
# Quotas
# --------------------------------------------------------------------------


def latest_quota(snapshots: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Quota of the newest snapshot with a positive quota, per date, OD, train and class.

    Ties on the newest day go to the largest quota.  A max over a
    (data_date, quota) struct is a hash aggregate with a map-side combine,
    cheaper than sorting a window at scale.
    """
    snaps = snapshots.filter(F.col("quota_configuration") > 0)
    if date_from is not None:
        snaps = snaps.filter(F.col("date") >= _date(date_from))
    if date_to is not None:
        snaps = snaps.filter(F.col("date") <= F.date_add(_date(date_to), 1))
    best = snaps.groupBy("date", "od", "train_number", "class").agg(
        F.max(F.struct("data_date", "quota_configuration")).alias("_best")
    )
    return best.select(
        "date", "od", "train_number", "class",
        F.col("_best.quota_configuration").alias("quota"),
        F.col("_best.data_date").alias("data_date"),
    )


def _offer_rows(tables: RailTables, date_from, date_to) -> DataFrame:
    """Offer x class with route, OD counts, revenue and quota: the mart's OD grain.

    An OD of one train can board on two dates (before and after midnight).  It
    is one offer row, with the larger of the two dates' quotas, so that its
    tickets count once.  A class that sold no ticket on an OD has no quota there.
    """
    offer = offer_by_class(train_offer(tables, date_from, date_to))
    quota = latest_quota(tables.occupancy_snapshots, date_from, date_to)
    quota = quota.groupBy(
        F.col("date").alias("_q_date"), F.col("od").alias("_q_od"),
        pad_train("train_number").alias("_q_train"), F.col("class").alias("_q_class"),
    ).agg(F.max("quota").alias("quota"))
    with_quota = offer.join(
        quota,
        (F.col("od_departure_date_short") == F.col("_q_date"))
        & (F.col("od") == F.col("_q_od"))
        & (F.col("train_number") == F.col("_q_train"))
        & (F.col("class") == F.col("_q_class")),
        "left",
    )
    rows = with_quota.groupBy(*GROUP_KEYS, "train_time", "composition").agg(F.max("quota").alias("quota"))
    metrics = od_ticket_metrics(tables, date_from, date_to)
    joined = with_route(rows, tables.corridor_ods).join(metrics, list(GROUP_KEYS), "left")
    return joined.withColumn("quota", F.when(F.col("occupancy").isNotNull(), F.col("quota")))


def _quota_aggs() -> list[Column]:
    long_route, short_route = "od_km = route_km", "od_km < route_km"
    return [
        _agg(f"max(CASE WHEN {long_route} THEN quota END) AS quota_long_route"),
        _agg(f"max(CASE WHEN {short_route} THEN quota END) AS quota_short_routes"),
        _agg(f"max(CASE WHEN {long_route} THEN occupancy_without_infants END) AS tickets_long_route"),
        _agg(f"max(CASE WHEN {short_route} THEN occupancy_without_infants END) AS tickets_short_routes"),
    ]


def route_quotas(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return (
        _offer_rows(tables, date_from, date_to)
        .groupBy("train_departure_date_short", "train_number", "class")
        .agg(*_quota_aggs())
    )


def class_seats(composition: Column) -> Column:
    return (
        F.when(F.col("class") == "Economy", composition * SEATS_PER_SET["Economy"])
        .when(F.col("class") == "Business", composition * SEATS_PER_SET["Business"])
        .otherwise(F.lit(None))
        .cast("int")
    )


def _rollup_aggs() -> list[Column]:
    seats = " ".join(f"WHEN class = '{c}' THEN max(composition) * {n}" for c, n in SEATS_PER_SET.items())
    return [
        _agg("sum(occupancy) AS total_occupancy"),
        _agg("max(composition) AS composition"),
        _agg(f"CAST(CASE {seats} END AS INT) AS available_seats"),
        _agg("CAST(sum(CAST(occupancy_without_infants AS DECIMAL(20,0)) * od_km) AS DECIMAL(38,2)) AS passengers_km"),
        _agg("max(route_km) AS _route_km"),
        _agg("CAST(sum(base_price + fees + penalties) AS DECIMAL(38,2)) AS total_amount_wo_vat"),
    ]


def class_capacity_rollup(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    rows = _offer_rows(tables, date_from, date_to)
    out = rows.groupBy("train_departure_date_short", "train_number", "train_time", "class").agg(*_rollup_aggs())
    return out.select(
        "train_departure_date_short", "train_number", "train_time", "class",
        "total_occupancy", "composition", "available_seats", "passengers_km",
        (F.col("available_seats").cast("decimal(20,0)") * F.col("_route_km")).cast("decimal(38,2)").alias("seats_km"),
        "total_amount_wo_vat",
    )


MART_SUM_COLUMNS = (
    "minimum_tickets", "minimum_tickets_promo", "intermediate_tickets", "intermediate_tickets_promo",
    "maximum_tickets", "maximum_tickets_promo", "no_shown", "residents", "non_residents", "individuals", "groups",
)


def _int_sum(name: str) -> Column:
    return _agg(f"CAST(sum(`{name}`) AS INT) AS `{name}`")


def metrics_class(tables: RailTables, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """The 79-column train x class metrics table for train dates in the range."""
    rows = with_calendar(_offer_rows(tables, date_from, date_to), tables.service_calendar)
    keys = [
        "train_departure_date_short", "train_number", "train_time", "class", "corridor_name", "direction",
        "route_km", "train_week_num", "train_year", "comparable_day", "day_category",
    ]
    aggs = [
        *_rollup_aggs(),
        *[_agg(f"sum({c}) AS {c}") for c in MART_SUM_COLUMNS],
        _agg("sum(base_price) AS total_base_price"),
        _agg("sum(fees) AS total_fees"),
        _agg("sum(penalties) AS total_penalties"),
        _agg("sum(amount_compensated) AS total_amount_compensated"),
        *[_agg(f"sum({c}) AS {c}") for c in ("minimum_revenue", "intermediate_revenue", "maximum_revenue", "no_level_revenue")],
        *[_agg(f"CAST(sum({c}) AS DECIMAL(38,4)) AS {c}") for c in (
            "minimum_standard_price", "intermediate_standard_price", "maximum_standard_price", "no_level_standard_price")],
        *[_int_sum(c) for c in PROFILE_COLUMNS.values()],
        *[_int_sum(c) for c in CHANNEL_COLUMNS.values()],
        *[_int_sum(c) for c in LEAD_TIME_COLUMNS.values()],
        *[_int_sum(c) for c in NATIONALITY_COLUMNS.values()],
        *_quota_aggs(),
    ]
    out = rows.groupBy(*keys).agg(*aggs).drop("train_time")
    times = padded_timetable(tables.timetable).select(
        F.col("_train5").alias("train_number"), "train_time"
    )
    out = out.join(times, "train_number", "left")
    return out.select(
        "train_departure_date_short", "train_number", "train_time", "class", "corridor_name", "direction",
        "route_km", F.date_format("train_departure_date_short", "EEE").alias("train_week_day"),
        "train_week_num", "train_year", "total_occupancy",
        *MART_SUM_COLUMNS[:6], "no_shown", "residents", "non_residents", "individuals", "groups",
        "total_base_price", "total_fees", "total_penalties", "total_amount_wo_vat", "total_amount_compensated",
        "available_seats", "passengers_km", "composition", "comparable_day",
        (F.col("available_seats").cast("decimal(20,0)") * F.col("route_km")).cast("decimal(38,2)").alias("seats_km"),
        "minimum_revenue", "intermediate_revenue", "maximum_revenue", "no_level_revenue",
        "minimum_standard_price", "intermediate_standard_price", "maximum_standard_price", "no_level_standard_price",
        *PROFILE_COLUMNS.values(), *CHANNEL_COLUMNS.values(),
        "tickets_less_one_hour", "tickets_between_1_and_6_hours", "tickets_between_6_and_12_hours",
        "tickets_between_12_and_24_hours", "tickets_between_24_and_48_hours", "tickets_between_48_and_72_hours",
        "tickets_between_72_hours_and_1_week", "tickets_without_operation_date_time",
        "tickets_between_1_and_2_weeks", "tickets_more_than_2_weeks",
        *NATIONALITY_COLUMNS.values(), "day_category",
        F.col("quota_long_route").cast("int").alias("quota_long_route"),
        F.col("quota_short_routes").cast("int").alias("quota_short_routes"),
        F.col("tickets_long_route").cast("int").alias("tickets_long_route"),
        F.col("tickets_short_routes").cast("int").alias("tickets_short_routes"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, default date range.
# --------------------------------------------------------------------------



_RANGE = "DATE '2023-01-01' AND DATE '2024-12-31'"
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in TICKET_ORDER_COLUMNS)

TRAVELLED_CTE_SQL = TICKET_DATES_SQL + f""",
tt_filtered AS (
    SELECT td.*, ta.price_level, coalesce(ta.promo_price, 'N') AS promo_price
    FROM ticket_dates td LEFT JOIN tariffs ta ON ta.tariff = td.tariff
    WHERE td.train_departure_date_short BETWEEN {_RANGE}
      AND td.compensation_type IS DISTINCT FROM 'Canceled Train'
),
tt_priced AS (
    SELECT f.*, fp.price AS standard_price
    FROM tt_filtered f LEFT JOIN fare_prices fp
      ON fp.price_set = 'A' AND fp.class = f.class AND fp.od = f.od AND fp.price_level = f.price_level
     AND f.train_departure_date_short BETWEEN fp.trip_date_from AND fp.trip_date_to
),
tt_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY {_ORDER}, standard_price DESC NULLS LAST) AS rn
    FROM tt_priced
),
travelled AS (
    SELECT r.* EXCLUDE (rn, groupyn), coalesce(r.groupyn, 'No') AS groupyn, pp.discount,
           lpad(r.train_number, 5, '0') AS train5
    FROM tt_ranked r LEFT JOIN passenger_profiles pp ON pp.profile = r.profile AND pp.class = r.class
    WHERE rn = 1
),
pay_summary AS (
    SELECT CAST(p.departure_date_time AS DATE) AS od_departure_date_short, p.train_number, p.od, p.class,
           p.ticket_number, coalesce(rr.residency, 'Not Resident') AS residency,
           min(p.operation_date_time) AS operation_date_time,
           CAST(sum(CASE WHEN p.compensation_status = 'Refunded'
                         THEN p.base_price + p.management_fee + p.payment_fee END) AS DECIMAL(18,2)) AS amount_compensated
    FROM payments p LEFT JOIN residency_rules rr ON rr.document_type = p.document_type
    GROUP BY 1, 2, 3, 4, 5, 6
),
legs AS (
    SELECT t.*, ps.residency, ps.operation_date_time, ps.amount_compensated,
           (epoch(t.departure_date) - epoch(ps.operation_date_time)) / 3600.0 AS lead_hours
    FROM travelled t LEFT JOIN pay_summary ps
      ON ps.ticket_number = t.ticket_number AND ps.od_departure_date_short = CAST(t.departure_date AS DATE)
     AND ps.train_number = t.train_number AND ps.od = t.od AND ps.class = t.class
)"""

TRAVELLED_TICKETS_SQL = "WITH " + TRAVELLED_CTE_SQL + """
SELECT ticket_number, train_departure_date_short, class, od, price_level, promo_price, standard_price,
       discount, base_price, groupyn
FROM travelled"""

PAYMENT_SUMMARY_SQL = "WITH " + TRAVELLED_CTE_SQL + " SELECT * FROM pay_summary"

OD_OCCUPANCY_AGGS_SQL = """
    count(*) AS occupancy,
    count(*) FILTER (WHERE profile <> 'Infant') AS occupancy_without_infants,
    count(*) FILTER (WHERE validating_time IS NULL) AS no_shown,
    count(*) FILTER (WHERE residency = 'Resident') AS residents,
    count(*) FILTER (WHERE residency <> 'Resident') AS non_residents,
    count(*) FILTER (WHERE groupyn = 'Yes' AND sales_channel <> 'OTA') AS groups,
    count(*) FILTER (WHERE coalesce(groupyn <> 'Yes', false)
                       OR (coalesce(sales_channel = 'OTA', false) AND coalesce(profile <> 'Infant', false))) AS individuals"""

OD_OCCUPANCY_COUNTS_SQL = "WITH " + TRAVELLED_CTE_SQL + f"""
SELECT train_departure_date_short, train5 AS train_number, class, od, {OD_OCCUPANCY_AGGS_SQL}
FROM legs GROUP BY 1, 2, 3, 4"""

FARE_LEVEL_AGGS_SQL = ",\n".join(
    f"count(*) FILTER (WHERE price_level = '{lv}' AND promo_price <> 'Y') AS {lv.lower()}_tickets,\n"
    f"count(*) FILTER (WHERE price_level = '{lv}' AND promo_price = 'Y') AS {lv.lower()}_tickets_promo"
    for lv in PRICE_LEVELS
)

FARE_LEVEL_COUNTS_SQL = "WITH " + TRAVELLED_CTE_SQL + f"""
SELECT train_departure_date_short, train5 AS train_number, class, od, {FARE_LEVEL_AGGS_SQL}
FROM travelled GROUP BY 1, 2, 3, 4"""

_NO_LEVEL_SQL = "(price_level IS NULL OR price_level NOT IN ('Minimum', 'Intermediate', 'Maximum'))"
_PAID_SQL = "(base_price + management_fee + payment_fee)"

REVENUE_AGGS_SQL = f"""
    CAST(sum(base_price) AS DECIMAL(28,2)) AS base_price,
    CAST(sum(management_fee + payment_fee) AS DECIMAL(28,2)) AS fees,
    CAST(sum(penalty_tariff) AS DECIMAL(28,2)) AS penalties,
""" + ",\n".join(
    f"CAST(sum({_PAID_SQL}) FILTER (WHERE price_level = '{lv}') AS DECIMAL(28,2)) AS {lv.lower()}_revenue"
    for lv in PRICE_LEVELS
) + f",\n    CAST(sum({_PAID_SQL}) FILTER (WHERE {_NO_LEVEL_SQL}) AS DECIMAL(28,2)) AS no_level_revenue"

REVENUE_BY_LEVEL_SQL = "WITH " + TRAVELLED_CTE_SQL + f"""
SELECT train_departure_date_short, train5 AS train_number, class, od, {REVENUE_AGGS_SQL}
FROM travelled GROUP BY 1, 2, 3, 4"""

_STD_VALUE_SQL = """(CASE WHEN standard_price * discount IS NULL THEN NULL
       WHEN standard_price * discount >= base_price THEN standard_price * discount + management_fee + payment_fee
       ELSE base_price + management_fee + payment_fee END)"""

STANDARD_AGGS_SQL = ",\n".join(
    f"CAST(sum({_STD_VALUE_SQL}) FILTER (WHERE price_level = '{lv}') AS DECIMAL(38,4)) AS {lv.lower()}_standard_price"
    for lv in PRICE_LEVELS
) + f",\n    CAST(sum(coalesce({_STD_VALUE_SQL}, {_PAID_SQL})) FILTER (WHERE {_NO_LEVEL_SQL}) AS DECIMAL(38,4)) AS no_level_standard_price"

STANDARD_REVENUE_SQL = "WITH " + TRAVELLED_CTE_SQL + f"""
SELECT train_departure_date_short, train5 AS train_number, class, od, {STANDARD_AGGS_SQL}
FROM travelled GROUP BY 1, 2, 3, 4"""

SEGMENT_VALUES_SQL = ", ".join(
    f"('{dim}', '{value}')" for dim, mapping in SEGMENT_DIMENSIONS.items() for value in mapping
)

SEGMENT_COUNTS_SQL = "WITH " + TRAVELLED_CTE_SQL + f""",
grp AS (SELECT DISTINCT train_departure_date_short, train5 AS train_number, class, od FROM travelled),
dims(dimension, value) AS (VALUES {SEGMENT_VALUES_SQL}),
hits AS (
    SELECT train_departure_date_short, train5 AS train_number, class, od, 'profile' AS dimension, profile AS value FROM travelled
    UNION ALL SELECT train_departure_date_short, train5, class, od, 'sales_channel', sales_channel FROM travelled
    UNION ALL SELECT train_departure_date_short, train5, class, od, 'nationality', nationality FROM travelled
)
SELECT g.train_departure_date_short, g.train_number, g.class, g.od, d.dimension, d.value,
       (SELECT count(*) FROM hits h WHERE h.train_departure_date_short = g.train_departure_date_short
          AND h.train_number = g.train_number AND h.class = g.class AND h.od = g.od
          AND h.dimension = d.dimension AND h.value = d.value) AS tickets
FROM grp g CROSS JOIN dims d"""

LEAD_BUCKET_SQL = """CASE WHEN operation_date_time IS NULL THEN 'no_operation'
     WHEN lead_hours < 1 THEN 'lt_1h' WHEN lead_hours < 6 THEN '1_6h' WHEN lead_hours < 12 THEN '6_12h'
     WHEN lead_hours < 24 THEN '12_24h' WHEN lead_hours < 48 THEN '24_48h' WHEN lead_hours < 72 THEN '48_72h'
     WHEN lead_hours < 168 THEN '72h_1w' WHEN lead_hours < 336 THEN '1_2w' ELSE 'gt_2w' END"""

LEAD_TIME_BUCKETS_SQL = "WITH " + TRAVELLED_CTE_SQL + f"""
SELECT train_departure_date_short, train5 AS train_number, class, od, {LEAD_BUCKET_SQL} AS bucket, count(*) AS tickets
FROM legs GROUP BY 1, 2, 3, 4, 5"""

NATIONALITY_AGGS_SQL = ", ".join(
    f"count(*) FILTER (WHERE nationality = '{code}') AS {name}" for code, name in NATIONALITY_COLUMNS.items()
)
NATIONALITY_SUMS_SQL = ", ".join(f"sum({name}) AS {name}" for name in NATIONALITY_COLUMNS.values())

OFFER_CTE_SQL = f""",
sold AS (
    SELECT DISTINCT train_departure_date_short, lpad(train_number, 5, '0') AS train_number, od,
           CAST(departure_date AS DATE) AS od_departure_date_short
    FROM ticket_dates WHERE train_departure_date_short BETWEEN {_RANGE}
),
comp AS (
    SELECT train_date AS train_departure_date_short, lpad(train_number, 5, '0') AS train_number, train_time,
           max(composition) AS composition
    FROM compositions WHERE train_date BETWEEN {_RANGE} GROUP BY 1, 2, 3
),
offer AS (
    SELECT coalesce(s.train_departure_date_short, c.train_departure_date_short) AS train_departure_date_short,
           coalesce(s.train_number, c.train_number) AS train_number, c.train_time, s.od,
           s.od_departure_date_short, c.composition
    FROM sold s FULL JOIN comp c
      ON s.train_departure_date_short = c.train_departure_date_short AND s.train_number = c.train_number
),
offer_class AS (
    SELECT o.*, cl.class FROM offer o CROSS JOIN (VALUES ('Economy'), ('Business')) cl(class)
),
routes AS (
    SELECT digit_corridor, parity_digit % 2 AS parity, max(corridor_name) AS corridor_name,
           max(direction) AS direction, max(od_km) AS route_km
    FROM corridor_ods GROUP BY 1, 2
),
od_kms AS (
    SELECT digit_corridor, parity_digit % 2 AS parity, od_name, max(od_km) AS od_km FROM corridor_ods GROUP BY 1, 2, 3
),
routed AS (
    SELECT oc.*, r.corridor_name, r.direction, r.route_km, k.od_km
    FROM offer_class oc
    LEFT JOIN routes r ON try_cast(substr(oc.train_number, 2, 1) AS INTEGER) = r.digit_corridor
                      AND try_cast(substr(oc.train_number, 5, 1) AS INTEGER) % 2 = r.parity
    LEFT JOIN od_kms k ON try_cast(substr(oc.train_number, 2, 1) AS INTEGER) = k.digit_corridor
                      AND try_cast(substr(oc.train_number, 5, 1) AS INTEGER) % 2 = k.parity
                      AND k.od_name = oc.od
),
quota_latest AS (
    SELECT date, od, train_number, class, quota_configuration AS quota, data_date FROM (
        SELECT *, row_number() OVER (PARTITION BY date, od, train_number, class
                                     ORDER BY data_date DESC, quota_configuration DESC) AS rn
        FROM occupancy_snapshots WHERE quota_configuration > 0)
    WHERE rn = 1
),
quota_padded AS (
    SELECT date, od, lpad(train_number, 5, '0') AS train_number, class, max(quota) AS quota
    FROM quota_latest WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01' GROUP BY 1, 2, 3, 4
),
od_counts AS (
    SELECT train_departure_date_short, train5 AS train_number, class, od, {OD_OCCUPANCY_AGGS_SQL},
           sum(amount_compensated) AS amount_compensated
    FROM legs GROUP BY 1, 2, 3, 4
),
od_revenue AS (
    SELECT train_departure_date_short, train5 AS train_number, class, od, {REVENUE_AGGS_SQL}, {STANDARD_AGGS_SQL},
           {FARE_LEVEL_AGGS_SQL}, {NATIONALITY_AGGS_SQL}
    FROM travelled GROUP BY 1, 2, 3, 4
),
quota_offer AS (
    SELECT r.train_departure_date_short, r.train_number, r.class, r.od, max(q.quota) AS quota
    FROM routed r JOIN quota_padded q ON q.date = r.od_departure_date_short AND q.od = r.od
         AND q.train_number = r.train_number AND q.class = r.class
    GROUP BY 1, 2, 3, 4
),
od_rows AS (
    SELECT r.*, c.* EXCLUDE (train_departure_date_short, train_number, class, od),
           v.* EXCLUDE (train_departure_date_short, train_number, class, od),
           CASE WHEN c.occupancy IS NOT NULL THEN q.quota END AS quota
    FROM (SELECT DISTINCT * EXCLUDE (od_departure_date_short) FROM routed) r
    LEFT JOIN od_counts c ON c.train_departure_date_short = r.train_departure_date_short
         AND c.train_number = r.train_number AND c.class = r.class AND c.od = r.od
    LEFT JOIN od_revenue v ON v.train_departure_date_short = r.train_departure_date_short
         AND v.train_number = r.train_number AND v.class = r.class AND v.od = r.od
    LEFT JOIN quota_offer q ON q.train_departure_date_short = r.train_departure_date_short
         AND q.train_number = r.train_number AND q.class = r.class AND q.od = r.od
),
class_rows AS (
    SELECT train_departure_date_short, train_number, train_time, class,
           max(corridor_name) AS corridor_name,
           sum(occupancy) AS total_occupancy, max(composition) AS composition,
           CAST(CASE WHEN class = 'Economy' THEN max(composition) * 304
                     WHEN class = 'Business' THEN max(composition) * 113 END AS INTEGER) AS available_seats,
           CAST(sum(CAST(occupancy_without_infants AS DECIMAL(20,0)) * od_km) AS DECIMAL(38,2)) AS passengers_km,
           max(route_km) AS route_km,
           CAST(sum(base_price + fees + penalties) AS DECIMAL(38,2)) AS total_amount_wo_vat,
           sum(intermediate_tickets) AS intermediate_tickets, sum(intermediate_tickets_promo) AS intermediate_tickets_promo,
           sum(maximum_tickets) AS maximum_tickets, sum(maximum_tickets_promo) AS maximum_tickets_promo,
           sum(minimum_standard_price) AS minimum_standard_price,
           sum(intermediate_standard_price) AS intermediate_standard_price,
           sum(maximum_standard_price) AS maximum_standard_price,
           sum(no_level_standard_price) AS no_level_standard_price,
           max(quota) FILTER (WHERE od_km = route_km) AS quota_long_route,
           max(quota) FILTER (WHERE od_km < route_km) AS quota_short_routes,
           max(occupancy_without_infants) FILTER (WHERE od_km = route_km) AS tickets_long_route,
           max(occupancy_without_infants) FILTER (WHERE od_km < route_km) AS tickets_short_routes,
           sum(residents) AS residents, sum(non_residents) AS non_residents,
           {NATIONALITY_SUMS_SQL}
    FROM od_rows GROUP BY 1, 2, 3, 4
)"""

MART_CTE_SQL = TRAVELLED_CTE_SQL + OFFER_CTE_SQL

TRAIN_OFFER_BY_CLASS_SQL = "WITH " + MART_CTE_SQL + """
SELECT DISTINCT train_departure_date_short, train_number, train_time, od, class, composition FROM offer_class"""

ROUTE_ATTRIBUTES_SQL = "WITH " + MART_CTE_SQL + """
SELECT DISTINCT train_departure_date_short, train_number, od, corridor_name, direction, route_km, od_km FROM routed"""

CALENDAR_ATTRIBUTES_SQL = "WITH " + TICKET_DATES_SQL + """
SELECT d.train_departure_date_short, coalesce(c.week_num, 0) AS train_week_num, coalesce(c.week_year, 0) AS train_year,
       c.comparable_day, coalesce(c.category, 'No info') AS day_category
FROM (SELECT DISTINCT train_departure_date_short FROM ticket_dates WHERE train_departure_date_short IS NOT NULL) d
LEFT JOIN service_calendar c ON c.day = d.train_departure_date_short"""

LATEST_QUOTA_SQL = "WITH " + MART_CTE_SQL + " SELECT date, od, train_number, class, quota FROM quota_latest"

ROUTE_QUOTAS_SQL = "WITH " + MART_CTE_SQL + """
SELECT train_departure_date_short, train_number, class,
       max(quota) FILTER (WHERE od_km = route_km) AS quota_long_route,
       max(quota) FILTER (WHERE od_km < route_km) AS quota_short_routes,
       max(occupancy_without_infants) FILTER (WHERE od_km = route_km) AS tickets_long_route,
       max(occupancy_without_infants) FILTER (WHERE od_km < route_km) AS tickets_short_routes
FROM od_rows GROUP BY 1, 2, 3"""

CLASS_CAPACITY_ROLLUP_SQL = "WITH " + MART_CTE_SQL + """
SELECT train_departure_date_short, train_number, train_time, class, total_occupancy, composition, available_seats,
       passengers_km, CAST(CAST(available_seats AS DECIMAL(20,0)) * route_km AS DECIMAL(38,2)) AS seats_km,
       total_amount_wo_vat
FROM class_rows"""
