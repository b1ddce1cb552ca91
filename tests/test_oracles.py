"""Each job against an independent SQL statement of what it returns, on two inputs:
the regular tables and a small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from gridspark.plans import chat, load, market, operations, records
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (load.daily_load_by_subsystem, load.DAILY_LOAD_BY_SUBSYSTEM_SQL),
    (load.clean_load_table, load.STANDARDISE_LOAD_SQL),
    (load.hour_profile, load.HOUR_PROFILE_SQL),
    (load.trend_and_stats, load.TREND_AND_STATS_SQL),
    (load.zscore_anomalies, load.ZSCORE_ANOMALIES_SQL),
    (load.local_anomalies, load.LOCAL_ANOMALIES_SQL),
    (load.load_lag_rolling_features, load.LAG_ROLLING_FEATURES_SQL),
    (load.forecast_baseline_backtest, load.FORECAST_BASELINE_BACKTEST_SQL),
    (load.region_correlation, load.REGION_CORRELATION_SQL),
    (load.weekend_effect, load.WEEKEND_EFFECT_SQL),
    (load.moving_average_daily, load.MOVING_AVERAGE_DAILY_SQL),
    (operations.evaluate_checks, operations.EVALUATE_CHECKS_SQL),
    (operations.error_summary, operations.ERROR_SUMMARY_SQL),
    (chat.chat_usage_hourly, chat.CHAT_USAGE_HOURLY_SQL),
    (chat.chat_sessions, chat.CHAT_SESSIONS_SQL),
    (market.price_by_step, market.PRICE_BY_STEP_SQL),
    (market.exchange_utilisation, market.EXCHANGE_UTILISATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    base = data_dir(sf)
    compare_with_sql(job(spark, base), sql, base)


def test_second_page_by_value(spark, sf001):
    from gridspark.plans.records import _RECORDS
    sql = _RECORDS + """,
    o AS (SELECT *, row_number() OVER (ORDER BY value ASC NULLS LAST, record_id) AS position,
                 count(*) OVER () AS total FROM rec WHERE dataset_id = 'cmo_pld')
    SELECT position, record_id, period_start, region, value, total, 2 * 25 < total AS has_next
    FROM o WHERE position BETWEEN 26 AND 50"""
    df = records.records_page(spark, sf001, dataset_id="cmo_pld", page=2, page_size=25, sort="value", order="asc")
    compare_with_sql(df, sql, sf001)
