"""Model kernels on generated series with known parameters, and forecasts of made-up corridors."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from railcast.operators import diagnostics, models

CUTOFF = dt.date(2024, 8, 1)
MODELS = ("linear", "holt_winters", "arimax", "boosted_trees")


@pytest.fixture(scope="module")
def daily(spark):
    """Made-up daily rows: a corridor with a weekly rhythm, one without a name, a short one and one that starts too late."""
    rng, rows = np.random.default_rng(5), []
    first = dt.date(2023, 1, 1)
    for corridor, start, level in (("A-B", 0, 200), (None, 0, 90), ("short", 560, 50), ("late", 600, 10)):
        for i in range(start, 640):
            day = first + dt.timedelta(days=i)
            if i in (590, 583):  # no trains
                continue
            people = int(level + 20 * (day.weekday() == 4) + rng.integers(-5, 6))
            people = None if i % 97 == 96 else people
            fares = None if people is None else people * 40 * (0.8 + 0.01 * (i % 17))
            rows.append((corridor, day, day.year, 1, "Summer" if day.month in (6, 7, 8) else "Normal", people, 4, fares, people and people * 40.0, 1.0 + (i % 5) / 10))
    schema = (
        "corridor_name string, train_departure_date_short date, train_year int, train_week_num int, day_category string, passengers long,"
        " number_of_services int, revenue double, revenue_without_promotion double, price_mix_ratio double"
    )
    return spark.createDataFrame(rows, schema).withColumns({"passengers_km": F.lit(1.0), "seats_km": F.lit(2.0)}).repartition(5)


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([], "day date, comparable_day date, category string, week_num int, week_year int")


def sold_twice(daily):
    """The same days with every ticket after the cut-off sold a second time."""
    later = F.when(F.col("train_departure_date_short") > F.lit(CUTOFF), 2).otherwise(1)
    return daily.withColumns({name: F.col(name) * later for name in ("passengers", "revenue", "revenue_without_promotion")})


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def tree_rows(daily, calendar, spark):
    return models.tree_training_rows(models.coming_days(daily, calendar), spark).cache()


def test_order_search_flags_one_order_per_series(daily):
    found = diagnostics.arima_order_selection(daily, max_p=2, max_q=1).collect()
    for corridor in ("A-B", None):
        mine = [r for r in found if r.corridor_name == corridor]
        assert len(mine) == 6 and len({r.n_obs for r in mine}) == 1
        assert [r.bic for r in mine if r.selected] == [min(r.bic for r in mine)]


def test_stored_pipeline_takes_daily_rows(daily, spark, tmp_path):
    pipeline, inputs = models.daily_pipeline()
    model = pipeline.fit(daily.filter("passengers is not null"))
    models.save_model(model, str(tmp_path / "store"), inputs)
    loaded, names = models.load_model(spark, str(tmp_path / "store"))
    assert names == inputs
    found = loaded.transform(daily).filter("corridor_name = 'A-B'")
    assert rows_of(found) == rows_of(model.transform(daily).filter("corridor_name = 'A-B'"))
    one = found.first()
    assert math.isclose(one.prediction, one.at_standard_prices * one.price_ratio**-0.7661)
