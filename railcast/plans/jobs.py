"""One job per published query: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet dataset per table.  The jobs only wire tables to
operators; the operators hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions import calendar
from railcast.functions import tickets as ticket_fns
from railcast.operators import demand, evaluation, features, mart, series
from railcast.session import stored
from railcast.sources.tables import RailTables


def _tables(spark: SparkSession, path: str) -> RailTables:
    return RailTables(spark, path)


# --- ticket-level derivations ----------------------------------------------

def train_service_dates(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return ticket_fns.train_service_dates(t.tickets, t.timetable)


def ticket_keys(spark: SparkSession, path: str) -> DataFrame:
    return ticket_fns.ticket_keys(_tables(spark, path).tickets)


def clean_phone_numbers(spark: SparkSession, path: str) -> DataFrame:
    return ticket_fns.clean_phone_numbers(_tables(spark, path).tickets)


# --- mart --------------------------------------------------------------------

def travelled_tickets(spark: SparkSession, path: str) -> DataFrame:
    return mart.travelled_tickets(_tables(spark, path))


def payment_summary(spark: SparkSession, path: str) -> DataFrame:
    return mart.payment_summary(_tables(spark, path))


def od_occupancy_counts(spark: SparkSession, path: str) -> DataFrame:
    return mart.od_occupancy_counts(_tables(spark, path))


def fare_level_counts(spark: SparkSession, path: str) -> DataFrame:
    return mart.fare_level_counts(_tables(spark, path))


def revenue_by_level(spark: SparkSession, path: str) -> DataFrame:
    return mart.revenue_by_level(_tables(spark, path))


def standard_revenue(spark: SparkSession, path: str) -> DataFrame:
    return mart.standard_revenue(_tables(spark, path))


def segment_counts(spark: SparkSession, path: str) -> DataFrame:
    return mart.segment_counts(_tables(spark, path))


def lead_time_buckets(spark: SparkSession, path: str) -> DataFrame:
    return mart.lead_time_buckets(_tables(spark, path))


def train_offer_by_class(spark: SparkSession, path: str) -> DataFrame:
    return mart.train_offer_by_class(_tables(spark, path))


def route_attributes(spark: SparkSession, path: str) -> DataFrame:
    return mart.route_attributes(_tables(spark, path))


def calendar_attributes(spark: SparkSession, path: str) -> DataFrame:
    return mart.calendar_attributes(_tables(spark, path))


def latest_quota(spark: SparkSession, path: str) -> DataFrame:
    return mart.latest_quota(_tables(spark, path).occupancy_snapshots).drop("data_date")


def route_quotas(spark: SparkSession, path: str) -> DataFrame:
    return mart.route_quotas(_tables(spark, path))


def class_capacity_rollup(spark: SparkSession, path: str) -> DataFrame:
    return mart.class_capacity_rollup(_tables(spark, path))


def metrics_class_mart(spark: SparkSession, path: str) -> DataFrame:
    return mart.metrics_class(_tables(spark, path))


# --- daily demand -------------------------------------------------------------

def _daily_full(spark: SparkSession, path: str) -> DataFrame:
    return demand.daily_demand_full(_tables(spark, path))


def daily_demand(spark: SparkSession, path: str) -> DataFrame:
    return demand.daily_demand(_tables(spark, path))


def demand_ratios(spark: SparkSession, path: str) -> DataFrame:
    return demand.demand_ratios(daily_demand(spark, path))


def filter_demand_dates(spark: SparkSession, path: str) -> DataFrame:
    return demand.filter_demand_dates(daily_demand(spark, path))


def dashboard_daily(spark: SparkSession, path: str) -> DataFrame:
    return demand.dashboard_daily(daily_demand(spark, path))


def remainder_segments(spark: SparkSession, path: str) -> DataFrame:
    return demand.remainder_segments(_daily_full(spark, path))


def segment_daily_series(spark: SparkSession, path: str) -> DataFrame:
    return demand.segment_daily_series(_daily_full(spark, path))


def monthly_nationalities(spark: SparkSession, path: str) -> DataFrame:
    return demand.monthly_nationalities(_tables(spark, path))


def weekday_distribution(spark: SparkSession, path: str) -> DataFrame:
    return demand.weekday_distribution(daily_demand(spark, path))


def complete_weeks(spark: SparkSession, path: str) -> DataFrame:
    return demand.complete_weeks(daily_demand(spark, path))


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    return demand.column_profile(daily_demand(spark, path))


def correlation_matrix(spark: SparkSession, path: str) -> DataFrame:
    return demand.correlation_matrix(demand.with_ratios(daily_demand(spark, path)))


# --- series windows and calendar -----------------------------------------------

def calendar_parts(spark: SparkSession, path: str) -> DataFrame:
    return series.calendar_parts(daily_demand(spark, path)).select(
        "corridor_name", series.DATE, "weekday", "day_name", "month", "year", "day_of_year", "capped_day_of_year"
    )


def hijri_day_tags(spark: SparkSession, path: str) -> DataFrame:
    return calendar.hijri_day_tags(_tables(spark, path).service_calendar, spark)


def demand_lags(spark: SparkSession, path: str) -> DataFrame:
    return series.with_lags(daily_demand(spark, path)).select(
        "corridor_name", series.DATE, "passengers", "lag_7", "lag_14", "lag_354", "lag_364"
    )


def rolling_mean_6(spark: SparkSession, path: str) -> DataFrame:
    return daily_demand(spark, path).select("corridor_name", series.DATE, series.rolling_mean().alias("rolling6"))


def first_difference(spark: SparkSession, path: str) -> DataFrame:
    return series.first_difference(daily_demand(spark, path)).select("corridor_name", series.DATE, "diff")


def chronological_split(spark: SparkSession, path: str) -> DataFrame:
    return series.with_split(daily_demand(spark, path)).select("corridor_name", series.DATE, "split")


def time_index(spark: SparkSession, path: str) -> DataFrame:
    return series.with_time_index(daily_demand(spark, path)).select(
        "corridor_name", series.DATE, "year_index", "day_index", "week_index"
    )


def standardized_measures(spark: SparkSession, path: str) -> DataFrame:
    daily = demand.with_ratios(daily_demand(spark, path))
    return daily.select(
        "corridor_name", series.DATE,
        series.standardized("yield").alias("yield_z"),
        series.standardized("number_of_services").alias("services_z"),
    )


def price_adjusted_demand(spark: SparkSession, path: str) -> DataFrame:
    daily = demand.with_ratios(daily_demand(spark, path))
    adjusted = series.price_adjust(F.col("passengers"), F.col("price_ratio"))
    return daily.select(
        "corridor_name", series.DATE, adjusted.alias("adjusted"),
        series.price_restore(adjusted, F.col("price_ratio")).alias("restored"),
    )


def fourier_terms(spark: SparkSession, path: str) -> DataFrame:
    out = series.with_fourier(daily_demand(spark, path))
    return out.select(
        "corridor_name", series.DATE, "trend", *[f"{f}_{k}" for k in range(1, 6) for f in ("sin", "cos")]
    )


def sequence_windows(spark: SparkSession, path: str) -> DataFrame:
    return series.sequence_windows(daily_demand(spark, path))


# --- features ------------------------------------------------------------------

def day_category_dummies(spark: SparkSession, path: str) -> DataFrame:
    return features.day_category_dummies(stored(daily_demand(spark, path), "daily"))


def service_weighted_dummies(spark: SparkSession, path: str) -> DataFrame:
    return features.service_weighted_dummies(stored(daily_demand(spark, path), "daily"))


def fold_unseen_categories(spark: SparkSession, path: str) -> DataFrame:
    return features.fold_unseen_categories(daily_demand(spark, path))


def training_rows(spark: SparkSession, path: str) -> DataFrame:
    return features.training_rows(daily_demand(spark, path))


def linear_feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    return features.linear_feature_matrix(stored(daily_demand(spark, path), "daily"), spark)


def arimax_exogenous_features(spark: SparkSession, path: str) -> DataFrame:
    return features.arimax_exogenous_features(daily_demand(spark, path))


def tree_feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    return features.tree_feature_matrix(stored(daily_demand(spark, path), "daily"), spark)


def align_feature_columns(spark: SparkSession, path: str) -> DataFrame:
    matrix = features.tree_feature_matrix(stored(daily_demand(spark, path), "daily"), spark)
    return features.align_features(matrix, features.STORED_FEATURES, keep=("corridor_name", series.DATE))


def sequence_features(spark: SparkSession, path: str) -> DataFrame:
    return features.sequence_features(daily_demand(spark, path), spark)


# --- forecast tables and metrics ---------------------------------------------------

def _naive(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.naive_forecast(daily_demand(spark, path))


def forecast_table(spark: SparkSession, path: str) -> DataFrame:
    daily = daily_demand(spark, path)
    return evaluation.forecast_table(daily, evaluation.naive_forecast(daily))


def residual_table(spark: SparkSession, path: str) -> DataFrame:
    daily = daily_demand(spark, path)
    return evaluation.residual_table(daily, evaluation.naive_forecast(daily))


def forecast_metrics(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.forecast_metrics(evaluation.scored_naive(daily_demand(spark, path)))


def overfit_report(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.overfit_report(evaluation.scored_naive(daily_demand(spark, path)))


def r2_at_prices(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.r2_at_prices(daily_demand(spark, path))


def hierarchy_metrics(spark: SparkSession, path: str) -> DataFrame:
    full = _daily_full(spark, path)
    segs = full.select(  # days without tickets have neither, and are not scored
        "corridor_name", series.DATE,
        (F.col("passengers") - F.coalesce("non_residents", F.lit(0))).alias("residents"),
        "non_residents",
    )
    return evaluation.hierarchy_metrics(segs)


def top_residuals(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.top_residuals(residual_table(spark, path))


def horizon_rows(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.horizon_rows(_naive(spark, path))


def missing_models(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.missing_models(forecast_table(spark, path))
