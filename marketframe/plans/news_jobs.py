"""Jobs that join news with the daily bars.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that keep
a table write it under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import news as N
from marketframe.operators.features import bar_features
from marketframe.plans.forecast_jobs import clean
from marketframe.session import output_path
from marketframe.sources.tables import read_table, write_job_table, write_table


def news_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price features of every clean bar with the number and mean sentiment of articles since the previous bar."""
    return N.with_news_indicators(bar_features(clean(spark, data_dir)), read_table(spark, data_dir, "news"))


def _return_rows(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Returns with news indicators, written once for the several steps of one run of ``job``."""
    return write_table(N.return_rows(news_indicators(spark, data_dir)), output_path(spark, job, "returns"))


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well no model, past returns, and past returns with news predict each symbol's next return."""
    return N.compare_forecasts(_return_rows(spark, data_dir, "compare_forecasts"))


def diversified_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """A portfolio of the symbols with a positive forecast return, weighted to spread the risk; written."""
    last_day = clean(spark, data_dir).agg(F.max("date").alias("date"))
    portfolio = N.diversified_portfolio(_return_rows(spark, data_dir, "diversified_portfolio"), last_day)
    return write_job_table(portfolio, "diversified_portfolio", "portfolio")


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move from five trading days before to five after good, bad and neutral news."""
    bars = write_table(clean(spark, data_dir).select("symbol", "date", "close"), output_path(spark, "news_event_study", "bars"))
    return N.news_event_study(bars, read_table(spark, data_dir, "news"))


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diversified portfolio refitted for every month and held through it, against all stocks equally; written."""
    results = N.backtest_portfolio(_return_rows(spark, data_dir, "backtest_portfolio"), clean(spark, data_dir))
    return write_job_table(results, "backtest_portfolio", "monthly_results")
