"""Report parsing, loads, feature tables and other queries against reference SQL."""

from __future__ import annotations

import pytest

from railcast.operators import demand, evaluation
from railcast.plans import jobs
from tests.compare import assert_same_rows, sql_rows


SEGMENT_CASES = [
    (jobs.remainder_segments, demand.REMAINDER_SEGMENTS_SQL),
    (jobs.segment_daily_series, demand.SEGMENT_DAILY_SERIES_SQL),
    (jobs.hierarchy_metrics, evaluation.HIERARCHY_METRICS_SQL),
    (jobs.daily_demand, demand.DAILY_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", SEGMENT_CASES, ids=[c[0].__name__ for c in SEGMENT_CASES])
def test_segments_match_reference_sql(spark, duck, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert_same_rows(df, sql_rows(duck, sql, df.columns), rel=1e-6)


def test_results_do_not_depend_on_shuffle_partitions(spark, duck, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        df = jobs.daily_demand(spark, sf_dir)
        assert_same_rows(df, sql_rows(duck, demand.DAILY_DEMAND_SQL, df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
