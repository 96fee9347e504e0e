"""Mart operators against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from railcast.functions import tickets as ticket_fns
from railcast.functions import calendar
from railcast.operators import demand, diagnostics, evaluation, mart, series
from railcast.plans import jobs, model_jobs
from tests.compare import assert_same_rows, sql_rows

CASES = [
    (jobs.train_service_dates, ticket_fns.TRAIN_SERVICE_DATES_SQL),
    (jobs.ticket_keys, ticket_fns.TICKET_KEYS_SQL),
    (jobs.clean_phone_numbers, ticket_fns.CLEAN_PHONE_NUMBERS_SQL),
    (jobs.travelled_tickets, mart.TRAVELLED_TICKETS_SQL),
    (jobs.payment_summary, mart.PAYMENT_SUMMARY_SQL),
    (jobs.od_occupancy_counts, mart.OD_OCCUPANCY_COUNTS_SQL),
    (jobs.fare_level_counts, mart.FARE_LEVEL_COUNTS_SQL),
    (jobs.revenue_by_level, mart.REVENUE_BY_LEVEL_SQL),
    (jobs.standard_revenue, mart.STANDARD_REVENUE_SQL),
    (jobs.segment_counts, mart.SEGMENT_COUNTS_SQL),
    (jobs.lead_time_buckets, mart.LEAD_TIME_BUCKETS_SQL),
    (jobs.train_offer_by_class, mart.TRAIN_OFFER_BY_CLASS_SQL),
    (jobs.route_attributes, mart.ROUTE_ATTRIBUTES_SQL),
    (jobs.calendar_attributes, mart.CALENDAR_ATTRIBUTES_SQL),
    (jobs.latest_quota, mart.LATEST_QUOTA_SQL),
    (jobs.route_quotas, mart.ROUTE_QUOTAS_SQL),
    (jobs.class_capacity_rollup, mart.CLASS_CAPACITY_ROLLUP_SQL),
    (jobs.daily_demand, demand.DAILY_DEMAND_SQL),
    (jobs.demand_ratios, demand.DEMAND_RATIOS_SQL),
    (jobs.filter_demand_dates, demand.FILTER_DEMAND_DATES_SQL),
    (jobs.dashboard_daily, demand.DASHBOARD_DAILY_SQL),
    (jobs.complete_weeks, demand.COMPLETE_WEEKS_SQL),
    (jobs.weekday_distribution, demand.WEEKDAY_DISTRIBUTION_SQL),
    (jobs.column_profile, demand.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(df, sql_rows(duck, sql, df.columns))


def test_mart_has_79_columns(spark, sf_dir):
    assert len(jobs.metrics_class_mart(spark, sf_dir).columns) == 79


SERIES_CASES = [
    (jobs.demand_lags, series.DEMAND_LAGS_SQL),
    (jobs.rolling_mean_6, series.ROLLING_MEAN_6_SQL),
    (jobs.first_difference, series.FIRST_DIFFERENCE_SQL),
    (jobs.chronological_split, series.CHRONOLOGICAL_SPLIT_SQL),
    (jobs.time_index, series.TIME_INDEX_SQL),
    (jobs.standardized_measures, series.STANDARDIZED_MEASURES_SQL),
    (jobs.price_adjusted_demand, series.PRICE_ADJUSTED_DEMAND_SQL),
    (jobs.calendar_parts, series.CALENDAR_PARTS_SQL),
    (jobs.fourier_terms, series.FOURIER_TERMS_SQL),
    (jobs.training_rows, series.TRAINING_ROWS_SQL),
    (jobs.hijri_day_tags, calendar.HIJRI_DAY_TAGS_SQL),
    (jobs.forecast_metrics, evaluation.FORECAST_METRICS_SQL),
    (jobs.overfit_report, evaluation.OVERFIT_REPORT_SQL),
    (jobs.forecast_table, evaluation.FORECAST_TABLE_SQL),
    (jobs.residual_table, evaluation.RESIDUAL_TABLE_SQL),
    (jobs.top_residuals, evaluation.TOP_RESIDUALS_SQL),
    (jobs.horizon_rows, evaluation.HORIZON_ROWS_SQL),
    (jobs.missing_models, evaluation.MISSING_MODELS_SQL),
    (jobs.r2_at_prices, evaluation.R2_AT_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", SERIES_CASES, ids=[c[0].__name__ for c in SERIES_CASES])
def test_series_match_reference_sql(spark, duck, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(df, sql_rows(duck, sql, df.columns))


DIAGNOSTIC_CASES = [
    (model_jobs.autocorrelation, diagnostics.AUTOCORRELATION_SQL),
    (model_jobs.periodogram, diagnostics.PERIODOGRAM_SQL),
    (model_jobs.residual_diagnostics, diagnostics.RESIDUAL_DIAGNOSTICS_SQL),
    (model_jobs.price_elasticity, diagnostics.PRICE_ELASTICITY_SQL),
]


@pytest.mark.parametrize("job,sql", DIAGNOSTIC_CASES, ids=[c[0].__name__ for c in DIAGNOSTIC_CASES])
def test_diagnostics_match_reference_sql(spark, duck, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(df, sql_rows(duck, sql, df.columns), rel=1e-5)
