"""marketframe: market-data analytics as Spark DataFrame jobs.

The library cleans daily price bars, derives rolling features, fits a
least-squares model for every symbol in one grouped pass, backtests and
forecasts; decodes stored or streamed quote-provider responses; builds,
validates and replays trading orders; and prices assets and portfolios
through joins.  Every operator takes and returns DataFrames, so the work is
planned by Catalyst and runs on the cluster, never on the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
