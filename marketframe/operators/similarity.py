"""Stocks whose daily returns move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def correlations(left: np.ndarray, right: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlations of all rows of ``left`` with all of ``right``, and their common days; NaN marks a missing return.

    A pair with fewer common days than ``least_days``, or without variation on them, has a correlation of minus infinity.
    """
    known = [~np.isnan(m) for m in (left, right)]
    x, y = (np.where(k, m, 0.0) for k, m in zip(known, (left, right)))
    k, m = (z.astype(float) for z in known)
    n, sx, sy = k @ m.T, x @ m.T, k @ y.T
    squares = [n * ((x * x) @ m.T), n * (k @ (y * y).T)]
    spread = [total - s * s for total, s in zip(squares, (sx, sy))]
    comparable = (n >= least_days) & (spread[0] > 1e-12 * squares[0]) & (spread[1] > 1e-12 * squares[1])
    with np.errstate(all="ignore"):
        found = (n * (x @ y.T) - sx * sy) / np.sqrt(spread[0] * spread[1])
    return np.where(comparable, np.clip(found, -1, 1), -np.inf), n.astype(int)


def similar_stocks(returns: DataFrame, peers: int = 5, least_days: int = 60, block: int = 1000) -> DataFrame:
    """The ``peers`` symbols whose ``returns(symbol, date, ret)`` correlate most with each symbol's on their common days.

    Symbols are dealt into blocks of about ``block``.  A task compares two blocks by matrix products and passes on the
    best peers only, so no table of all pairs arises, and every pair is compared.
    """
    series = returns.where("ret is not null").groupBy("symbol").agg(F.collect_list(F.datediff("date", F.lit("1970-01-01"))).alias("days"), F.collect_list("ret").alias("rets"))
    blocks = -(-returns.select("symbol").distinct().count() // block) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})

    def compare(some: pd.DataFrame) -> pd.DataFrame:
        first = min(map(min, some["days"]))
        table = np.full((len(some), max(map(max, some["days"])) - first + 1), np.nan)
        for row, days, rets in zip(table, some["days"], some["rets"]):
            row[np.asarray(days) - first] = rets
        symbols, is_one = some["symbol"].to_numpy(), (some["own"] == some["one"]).to_numpy()
        sides = [(is_one, ~is_one), (~is_one, is_one)] if not is_one.all() else [(is_one, is_one)]
        found = []
        for mine, theirs in sides:
            r, n = correlations(table[mine], table[theirs], least_days) if mine.any() and theirs.any() else (np.empty((0, 0)), None)
            if mine is theirs:
                np.fill_diagonal(r, -np.inf)
            best = np.argsort(-r, axis=1, kind="stable")[:, :peers]
            at, rank = np.nonzero(np.take_along_axis(r, best, 1) > -np.inf) if r.size else ([], [])
            found += [(symbols[mine][i], symbols[theirs][j], r[i, j], n[i, j]) for i, j in zip(at, best[at, rank] if r.size else [])]
        return pd.DataFrame(found, columns=["symbol", "peer", "correlation", "n_days"])

    best = dealt.groupBy("one", "two").applyInPandas(compare, "symbol string, peer string, correlation double, n_days bigint")
    # At most ``peers`` rows per symbol and block are left.
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= peers).select("symbol", "rank", "peer", "correlation", "n_days")
