"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from marketframe.plans import feed_jobs, forecast_jobs

JOBS = [
    feed_jobs.price_history,
    feed_jobs.quote_and_history,
    feed_jobs.format_epochs,
    feed_jobs.candles_to_daily_bars,
    feed_jobs.approx_distinct_symbols_by_day,
    forecast_jobs.holdout_last,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_session_zone(spark, sf001, job):
    before = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
