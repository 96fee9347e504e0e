"""Boundary cases on small frames built here, and known-answer checks of the kernels."""

from __future__ import annotations

import datetime as dt
import math
import os
import threading
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from railcast.functions import tickets as ticket_fns
from railcast.functions.calendar import UMM_AL_QURA_MONTH_STARTS, hijri_days, hijri_months
from railcast.operators import diagnostics, evaluation, ingest, mart, models, series
from railcast.session import scratch_path
from railcast.sources import reports

D = dt.date
T = dt.datetime


def test_train_date_and_service_day(spark):
    timetable = spark.createDataFrame(
        [("01001", "23:30:00"), ("02003", "05:00:00"), ("03005", "05:01:00")], "train_number string, departure_time string"
    )
    tickets = spark.createDataFrame(
        [("A", T(2024, 3, 2, 0, 40), "1001"), ("B", T(2024, 3, 2, 5, 0), "2003"), ("C", T(2024, 3, 2, 5, 30), "3005"),
         ("D", T(2024, 3, 2, 9, 0), "99999")],
        "ticket_number string, departure_date timestamp_ntz, train_number string",
    )
    rows = {r.ticket_number: r for r in ticket_fns.train_service_dates(tickets, timetable).collect()}
    assert rows["A"].train_departure_date_short == D(2024, 3, 1)
    assert rows["A"].train_departure_date_time == T(2024, 3, 1, 23, 30)
    assert rows["B"].service_date == D(2024, 3, 1)
    assert rows["C"].service_date == D(2024, 3, 2)
    assert rows["D"].train_departure_date_short is None


def test_clean_phone(spark):
    df = spark.createDataFrame(
        [("+1", "+1555-0100"), (None, "+1555-0100"), ("+1", None), ("+44", "44-12-34"), ("+9", "+9+9-1234567890123456")],
        "prefix string, telephone string",
    )
    out = [r[0] for r in df.select(ticket_fns.clean_phone("prefix", "telephone")).collect()]
    assert out == ["5550100", "+15550100", None, "441234", "+9123456789012"]


def test_occupancy_dedupe_compares_numbers(spark):
    snaps = spark.createDataFrame(
        [(D(2024, 1, 1), "A-B", "01001", "Economy", D(2024, 1, 2), 9, 50),
         (D(2024, 1, 1), "A-B", "01001", "Economy", D(2024, 1, 2), 10, 40),
         (D(2024, 1, 1), "A-B", "01001", "Economy", D(2024, 1, 2), 10, 40)],
        "date date, od string, train_number string, class string, data_date date, ticket_reserved int, quota_configuration int",
    )
    out = ingest.dedupe_occupancy_snapshots(snaps).collect()
    assert len(out) == 1 and out[0].ticket_reserved == 10


def test_date_runs(spark):
    df = spark.createDataFrame([(T(2024, 1, d, 8, 0),) for d in (1, 2, 2, 3, 5)], "departure_date timestamp_ntz")
    runs = sorted((r.date_from, r.date_to, r.days) for r in ingest.date_runs(df, "departure_date").collect())
    assert runs == [(D(2024, 1, 1), D(2024, 1, 3), 3), (D(2024, 1, 5), D(2024, 1, 5), 1)]


def test_latest_positive_quota(spark):
    snaps = spark.createDataFrame(
        [(D(2024, 1, 1), "A-B", "01001", "Economy", D(2024, 1, 3), 0),
         (D(2024, 1, 1), "A-B", "01001", "Economy", D(2024, 1, 2), 50),
         (D(2024, 1, 1), "A-B", "01001", "Economy", D(2024, 1, 1), 70),
         (D(2024, 1, 1), "A-C", "01001", "Economy", D(2024, 1, 1), None)],
        "date date, od string, train_number string, class string, data_date date, quota_configuration int",
    )
    out = mart.latest_quota(snaps).collect()
    assert [(r.od, r.quota) for r in out] == [("A-B", 50)]


def test_lead_time_buckets(spark):
    dep = T(2024, 1, 20, 12, 0)
    rows = [(dep, dep + dt.timedelta(minutes=5)), (dep, dep - dt.timedelta(hours=1)),
            (dep, dep - dt.timedelta(hours=336)), (dep, None), (dep, dep - dt.timedelta(hours=167, minutes=59))]
    df = spark.createDataFrame(rows, "departure_date timestamp_ntz, operation_date_time timestamp_ntz")
    out = [r[0] for r in df.select(mart._lead_bucket()).collect()]
    assert out == ["lt_1h", "1_6h", "gt_2w", "no_operation", "72h_1w"]


def test_seats_and_standard_value(spark):
    df = spark.createDataFrame(
        [("Economy", 2, "Minimum", None, 1.0, 10.0, 1.0, 0.5), ("Business", 2, None, None, None, 10.0, 1.0, 0.5),
         ("ECONOMY ", 2, "Maximum", 30.0, 0.5, 10.0, 1.0, 0.5)],
        "class string, composition int, price_level string, standard_price double, discount double, "
        "base_price double, management_fee double, payment_fee double",
    )
    out = df.select(mart.class_seats(F.col("composition")).alias("seats"), mart._standard_value().alias("v"),
                    F.coalesce(mart._standard_value(), mart._paid()).alias("no_level")).collect()
    assert [r.seats for r in out] == [608, 226, None]
    assert out[0].v is None and out[1].no_level == 11.5 and out[2].v == 16.5


def test_services_and_price_mix(spark):
    from railcast.operators.demand import daily_series

    cols = ["intermediate_tickets", "intermediate_tickets_promo", "maximum_tickets", "maximum_tickets_promo"]
    rows = [("X", D(2024, 1, 1), 2, 50, 20, 10, 15, 5), ("X", D(2024, 1, 1), 3, 50, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "corridor_name string, train_departure_date_short date, composition int, "
                                     "total_occupancy long, " + ", ".join(f"{c} long" for c in cols))
    for c in ["train_year", "train_week_num", "total_amount_wo_vat", "passengers_km", "seats_km", "residents",
              "non_residents", "minimum_standard_price", "intermediate_standard_price", "maximum_standard_price",
              "no_level_standard_price", "day_category", *mart.NATIONALITY_COLUMNS.values()]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    r = daily_series(df).first()
    assert r.number_of_services == 3
    assert r.passengers == 100
    assert math.isclose(r.price_mix_ratio, 1.21)


def test_rolling_mean_and_split(spark):
    df = spark.createDataFrame([("X", D(2024, 1, d), d) for d in range(1, 12)],
                               "corridor_name string, train_departure_date_short date, passengers long")
    rolled = [r[0] for r in df.select(series.rolling_mean().alias("r")).orderBy(series.DATE).collect()]
    assert rolled[:5] == [None] * 5 and rolled[5] == 3.5
    splits = [r.split for r in series.with_split(df).orderBy(series.DATE).collect()]
    assert splits.count("train") == 8 and splits[-3:] == ["test"] * 3


def test_hijri_tags(spark):
    days = {r.day: r.tag for r in hijri_days(spark).collect()}
    assert days[D(2024, 3, 11)] == "ramadan_1"
    assert days[D(2024, 6, 16)] == "dul_hijja_10"
    assert days[D(2025, 3, 1)] == "ramadan_1"
    assert days[D(2024, 1, 1)] == "None"
    assert days[D(2026, 2, 18)] == "ramadan_1"
    known = {D.fromisoformat(day): (year, month) for day, year, month in UMM_AL_QURA_MONTH_STARTS}
    assert known == {start: (year, month) for start, _, year, month in hijri_months(spark) if start in known}


def test_error_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0), (None, 4.0)], "a double, p double")
    r = df.agg(*evaluation.error_metrics(F.col("a"), F.col("p"))).first()
    assert round(r.mae, 2) == 0.67 and round(r.mse, 2) == 1.33 and round(r.rmse, 2) == 1.15 and round(r.r2, 3) == -1.0


def _sheet_rows(file, header_at, labels, extra=()):
    rows = [(file, "S", i, ["preamble", None]) for i in range(header_at)]
    rows.append((file, "S", header_at, list(labels)))
    rows += [(file, "S", header_at + 1 + i, list(r)) for i, r in enumerate(extra)]
    return rows


def test_header_detection(spark):
    labels = list(reports.OCCUPANCY_LABELS)
    with_blank = labels[:3] + [None] + labels[3:]
    swapped = [labels[1], labels[0]] + labels[2:]
    rows = (_sheet_rows("at49", 49, labels) + _sheet_rows("at50", 50, labels)
            + _sheet_rows("blank", 3, with_blank) + _sheet_rows("swapped", 3, swapped)
            + [("broken", None, None, None)])
    cells = spark.createDataFrame(rows, "file string, sheet string, row_no int, cells array<string>")
    found = {r.file: (r.kind, r.header_row) for r in reports.detect_report_sheets(cells).collect()}
    assert found == {"at49": ("occupancy", 49), "at50": ("none", None), "blank": ("occupancy", 3),
                     "swapped": ("none", None), "broken": ("unreadable", None)}


def test_quarantine_rejects_footer_and_parses_text(spark):
    labels = list(reports.OCCUPANCY_LABELS)
    good = ["2024-12-30", "A-B", "A", "B", "T1", "01001", "Economy"] + ["5"] * 17
    footer = ["Total"] + [None] * 22 + ["3"]
    blank = [" "] * 24
    cells = spark.createDataFrame(_sheet_rows("f", 2, labels, [good, footer, blank]),
                                  "file string, sheet string, row_no int, cells array<string>")
    parsed = reports.parsed_report(cells, reports.OCCUPANCY).orderBy("row_no").collect()
    assert [r.clean for r in parsed] == [True, False, False]
    assert parsed[0].date == D(2024, 12, 30) and parsed[0].quota_configuration == 5
    assert parsed[1].missing == ["date", "od", "train_number", "class", "quota_configuration", "ticket_reserved"]


def test_partial_autocorrelation_of_ar1():
    phi = 0.6
    acf = np.array([phi ** k for k in range(1, 8)])
    pacf = diagnostics._durbin_levinson(acf)
    assert math.isclose(pacf[0], phi, rel_tol=1e-9)
    assert np.allclose(pacf[1:], 0.0, atol=1e-9)


def test_stl_parts_sum_and_trend():
    rng = np.random.default_rng(7)
    t = np.arange(800)
    trend = 100 + 0.05 * t
    season = 10 * np.sin(2 * np.pi * t / 365)
    x = trend + season + rng.normal(0, 0.5, len(t))
    tr, se, re = diagnostics.stl(x, 365)
    assert np.allclose(tr + se + re, x)
    assert np.max(np.abs(tr - trend)) < 0.05 * x.mean()


def test_adf_separates_walk_from_noise():
    rng = np.random.default_rng(3)
    walk = np.cumsum(rng.normal(size=600))
    noise = rng.normal(size=600)
    crit = diagnostics._adf_critical(600)
    assert diagnostics._adf(noise)[0] < crit[0]
    assert diagnostics._adf(walk)[0] > crit[2]


def test_arma_order_prefers_true_order():
    rng = np.random.default_rng(11)
    e = rng.normal(size=1500)
    y = np.zeros(1500)
    for i in range(2, 1500):
        y[i] = 0.5 * y[i - 1] - 0.3 * y[i - 2] + e[i]
    grid = [(p, q, *diagnostics.arma_bic(y, p, q, 3, 1)) for p in range(4) for q in range(2)]
    best = min(grid, key=lambda r: r[2])
    assert best[:2] == (2, 0)
    assert len({r[3] for r in grid}) == 1


def test_elasticity_recovered(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        ratio = float(rng.uniform(0.6, 1.0))
        passengers = int(round(1000 * ratio ** -0.7))
        rows.append(("X", D(2023, 1, 1) + dt.timedelta(days=i), passengers, 1000.0 * ratio, 1000.0))
    daily = spark.createDataFrame(rows, "corridor_name string, train_departure_date_short date, passengers long, "
                                        "revenue double, revenue_without_promotion double")
    daily = daily.withColumn("passengers_km", F.lit(1.0)).withColumn("seats_km", F.lit(2.0))
    r = diagnostics.price_elasticity(daily).first()
    assert abs(r.elasticity - (-0.7)) < 0.02 and r.n == 200


def test_linear_fit_recovers_coefficients(spark):
    rows = [("X", D(2024, 1, 1) + dt.timedelta(days=i), "train", float(i % 7), float(i % 5), 3.0 + 2.0 * (i % 7) - 1.5 * (i % 5))
            for i in range(60)]
    rows.append(("Y", D(2024, 1, 1), "train", 1.0, 1.0, None))
    df = spark.createDataFrame(rows, "corridor_name string, train_departure_date_short date, split string, "
                                     "a double, b double, y double")
    coef = {(r.corridor_name, r.feature): r.coefficient
            for r in models.fit_linear_per_series(df, ["a", "b"], "y").collect()}
    assert math.isclose(coef[("X", "intercept")], 3.0, abs_tol=1e-8)
    assert math.isclose(coef[("X", "a")], 2.0, abs_tol=1e-8) and math.isclose(coef[("X", "b")], -1.5, abs_tol=1e-8)


def test_comparison_has_every_boosting_preset(spark, sf_dir, monkeypatch):
    from railcast.plans import model_jobs

    for params in models.BOOSTING_PRESETS.values():  # a few trees show which presets are compared
        monkeypatch.setitem(params, "maxIter", 2)
    rows = model_jobs.model_comparison(spark, sf_dir).collect()
    corridors = {r[series.KEYS[0]] for r in rows}
    trees = sorted((str(r[series.KEYS[0]]), r.preset) for r in rows if r.feature_set == "tree")
    assert trees == sorted((str(c), preset) for c in corridors for preset in ("fast", "slow", "final"))
    assert sum(r.best for r in rows) == len(corridors)


def test_boosting_presets_are_fitted_together_on_few_parts(spark, monkeypatch):
    together = threading.Barrier(3, timeout=60)

    def scores(rows, preset, keys):
        together.wait()  # breaks unless all three are under way
        return preset, rows.rdd.getNumPartitions()

    monkeypatch.setattr(models, "_boosted_scores", scores)
    found = models._boosted_scores_by_preset(spark.range(100).repartition(8), ("fast", "slow", "final"))
    assert found == [("fast", 1), ("slow", 1), ("final", 1)]


def test_refresh_is_idempotent(spark, small_dir):
    from railcast.plans.refresh import refresh
    from railcast.sources.tables import RailTables

    tables = RailTables(spark, small_dir)
    root = scratch_path(spark, "refresh-test")
    first = sorted(map(tuple, refresh(tables, tables.report_cells, root, overlay=True).collect()))
    again = sorted(map(tuple, refresh(tables, tables.report_cells, root, overlay=True).collect()))
    assert first and first == again
    tickets = spark.read.parquet(os.path.join(root, "tickets"))
    assert tickets.count() == tickets.select("ticket_number").distinct().count()


def test_od_boarding_on_both_sides_of_midnight_counts_once(spark, small_dir):
    from railcast.sources.tables import RailTables

    tables = RailTables(spark, small_dir)
    sold = tables.tickets.filter("status = 'Sold' AND class = 'Economy' AND validating_time IS NOT NULL")
    one = sold.orderBy("ticket_number").limit(1).drop("departure_date", "train_number", "ticket_number")
    boardings = spark.createDataFrame(  # one train leaving at 23:30, the same OD boarding before and after midnight
        [("N1", "01001", T(2024, 3, 1, 23, 40)), ("N2", "01001", T(2024, 3, 2, 0, 10)), ("N3", "01001", T(2024, 3, 2, 0, 10))],
        "ticket_number string, train_number string, departure_date timestamp_ntz",
    )
    night = tables.with_tables(
        tickets=boardings.crossJoin(one).select(tables.tickets.columns),
        timetable=spark.createDataFrame([("01001", "23:30:00")], "train_number string, departure_time string"),
    )
    rows = mart.class_capacity_rollup(night, "2024-03-01", "2024-03-01").filter("total_occupancy IS NOT NULL").collect()
    assert [(r.train_number, r["class"], r.total_occupancy) for r in rows] == [("01001", "Economy", 3)]


def test_weekdays_of_trains_off_all_corridors(spark):
    from railcast.operators.demand import weekday_distribution

    days = spark.createDataFrame(
        [(None, D(2024, 1, 7), 10), (None, D(2024, 1, 14), 20), ("X", D(2024, 1, 7), 5)],
        f"corridor_name string, {series.DATE} date, passengers long",
    )
    rows = {(r.corridor_name, r.weekday): (r.days, r["median"]) for r in weekday_distribution(days).collect()}
    assert rows == {(None, 1): (2, 15.0), ("X", 1): (1, 5.0)}


def test_times_are_parsed_strictly_in_any_session_zone(spark):
    texts = ["2024-12-30 12:30:15", "2024-12-30 12:30:75", "2024-02-30 10:00:00", "2024-03-31 02:30:00.25", "30.12.2024", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    lead = spark.createDataFrame([(T(2024, 3, 31, 4, 0), T(2024, 3, 30, 4, 0))],
                                 "departure_date timestamp_ntz, operation_date_time timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # its clocks change on 2024-03-31
    try:
        rows = df.select("i", reports.parse_minute(F.col("x")).alias("t"), reports.parse_day(F.col("x")).alias("d")).orderBy("i").collect()
        assert lead.select(mart._lead_bucket()).first()[0] == "24_48h"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.t for r in rows] == [T(2024, 12, 30, 12, 30), None, None, T(2024, 3, 31, 2, 30), None, None]
    assert [r.d for r in rows] == [D(2024, 12, 30), None, None, D(2024, 3, 31), None, None]


def test_tied_tickets_keep_one_row_each(spark):
    rows = [(f"t{i % 40}", T(2024, 1, 1), f"sheet{i}") for i in range(200)]
    tickets = spark.createDataFrame(rows, "ticket_number string, departure_date timestamp_ntz, sheet string")
    payments = spark.createDataFrame([], "ticket_number string, operation_date_time timestamp_ntz")
    kept = [
        {(r.ticket_number, r.sheet) for r in ingest.mark_latest_ticket(tickets.repartition(n), payments).filter("kept").collect()}
        for n in (1, 7)
    ]
    assert len(kept[0]) == 40 and kept[0] == kept[1]
