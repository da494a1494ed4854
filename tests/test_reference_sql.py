"""Every job that has reference SQL returns the same bag of rows as that SQL."""

from __future__ import annotations

import pytest

from compare import diff
from marketframe.plans import feed_jobs, forecast_jobs, news_jobs, oracle, order_jobs


def job(name):
    for module in (forecast_jobs, feed_jobs, order_jobs, news_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", oracle.names())
def test_matches_reference_sql(spark, sf001, name):
    assert diff(job(name)(spark, sf001), sf001, oracle.sql(name)) == []


@pytest.mark.parametrize("name", oracle.names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert diff(job(name)(spark, odd_dir), odd_dir, oracle.sql(name)) == []
