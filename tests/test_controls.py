"""Commercial controls against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from railcast.operators import controls, evaluation, mart
from railcast.plans import control_jobs
from railcast.sources.tables import RailTables
from tests.compare import assert_same_rows, sql_rows

CASES = [
    (control_jobs.payment_reconciliation, controls.PAYMENT_RECONCILIATION_SQL),
    (control_jobs.booking_pace, controls.BOOKING_PACE_SQL),
    (control_jobs.leg_load_profile, controls.LEG_LOAD_PROFILE_SQL),
    (control_jobs.cancelled_trains, controls.CANCELLED_TRAINS_SQL),
    (control_jobs.lookup_gaps, controls.LOOKUP_GAPS_SQL),
    (control_jobs.revenue_change_drivers, controls.REVENUE_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert df.count() > 0
    assert_same_rows(df, sql_rows(duck, sql, df.columns))


def test_outcomes_of_reconciliation(spark):
    schema = "ticket_number string, operation_amount decimal(18,2)"
    tickets = spark.createDataFrame([(n, Decimal(a)) for n, a in [("a", 10), ("a", 8), ("b", 5), ("c", 7), ("d", 4), ("A", 1)]], schema)
    payments = spark.createDataFrame([(n, Decimal(a)) for n, a in [("a", 10), ("c", 7), ("c", -7), ("d", 4), ("d", 4), ("x", 3)]], schema)
    found = {r.ticket_number: tuple(r)[1:] for r in controls.payment_reconciliation(tickets, payments).collect()}
    assert found == {
        "a": (10, 10, 0, 0, "matched"), "A": (1, None, None, None, "no_payment"), "b": (5, None, None, None, "no_payment"),
        "c": (7, 7, -7, -7, "refunded"), "d": (4, 8, 0, 4, "different"), "x": (None, 3, 0, None, "no_ticket"),
    }


@pytest.fixture(scope="module")
def one_train(spark, small_dir):
    """A made-up train over three stations that sold Economy tickets only."""
    tables = RailTables(spark, small_dir)
    day = dt.datetime(2024, 3, 1, 9)
    ods = [("R", 1, "Outbound", 1, od, Decimal(km)) for od, km in (("A-B", 40), ("A-C", 100), ("B-C", 60))]
    sold = [("1", "A-C", "Adult", day), ("2", "A-B", "Adult", None), ("3", "B-C", "Adult", day), ("4", "A-C", "Infant", day), ("5", "A-C", None, day)]
    rest = tables.tickets.limit(1).drop(
        "ticket_number", "od", "profile", "validating_time", "departure_date", "train_number", "class", "compensation_type"
    )
    tickets = spark.createDataFrame(sold, "ticket_number string, od string, profile string, validating_time timestamp_ntz").selectExpr(
        "*", "timestamp_ntz'2024-03-01 10:00:00' as departure_date", "'1001' as train_number", "'Economy' as class", "string(null) as compensation_type"
    ).crossJoin(rest)
    quotas = [(day.date(), "A-C", "01001", kind, day.date(), 50) for kind in ("Economy", "Business")]
    return tables.with_tables(
        tickets=tickets,
        corridor_ods=spark.createDataFrame(
            ods, "corridor_name string, digit_corridor int, direction string, parity_digit int, od_name string, od_km decimal(10,2)"
        ),
        timetable=spark.createDataFrame([("01001", "08:00:00")], "train_number string, departure_time string"),
        compositions=spark.createDataFrame([(day.date(), "01001", "08:00:00", 2)], "train_date date, train_number string, train_time string, composition int"),
        occupancy_snapshots=spark.createDataFrame(
            quotas, "date date, od string, train_number string, class string, data_date date, quota_configuration int"
        ),
    )


def test_loads_between_stations(one_train):
    """A passenger counts on every leg from boarding to leaving."""
    found = {(r["class"], r.station): (r.booked, r.boarded, r.available_seats) for r in controls.leg_load_profile(one_train).collect()}
    assert found == {
        ("Economy", "A"): (2, 1, 608), ("Economy", "B"): (2, 2, 608), ("Business", "A"): (0, 0, 226), ("Business", "B"): (0, 0, 226),
    }


def test_a_class_without_tickets_has_no_quota(one_train):
    found = {r["class"]: (r.quota_long_route, r.tickets_long_route) for r in mart.route_quotas(one_train).collect()}
    assert found == {"Economy": (50, 1), "Business": (None, None)}
    assert {r["class"]: r.quota_long_route for r in mart.metrics_class(one_train).collect()} == {"Economy": 50, "Business": None}


def test_days_without_tickets_are_not_scored(spark):
    """Ten days of steady made-up demand, the last without tickets: neither segment is scored as an error."""
    days = [(None, dt.date(2024, 1, 1) + dt.timedelta(days=i), None if i == 9 else 30, None if i == 9 else 10) for i in range(10)]
    segments = spark.createDataFrame(days, "corridor_name string, train_departure_date_short date, residents long, non_residents long")
    assert {(r.segment, r.mae) for r in evaluation.hierarchy_metrics(segments).collect()} == {("residents", 0), ("non_residents", 0), ("total", 0)}
