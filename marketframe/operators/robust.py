"""Linear fits that outliers pull on with a bounded force only."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.regression import fit_linear_by_symbol, predict

#: Residuals beyond this many scales count by their size instead of its square.
BEND = 1.345


def huber_loss(u: np.ndarray) -> np.ndarray:
    size = np.abs(u)
    return np.where(size <= BEND, u * u / 2, BEND * size - BEND * BEND / 2)


def least_huber(x: np.ndarray, y: np.ndarray, scale: float, start: np.ndarray) -> np.ndarray:
    """Coefficients, the intercept first, with the least summed loss of ``(y - x @ b) / scale``.

    Reweighted least squares: a row's weight is its pull relative to that of a plain square.  Each step lowers the
    loss, which has no other minimum than the least.
    """
    b, loss = start, huber_loss((y - x @ start) / scale).sum()
    for _ in range(1000):
        size = np.abs(y - x @ b) / scale
        root = np.sqrt(BEND / np.maximum(size, BEND))[:, None]
        b = np.linalg.lstsq(x * root, y * root[:, 0], rcond=1e-12)[0]
        before, loss = loss, huber_loss((y - x @ b) / scale).sum()
        if before - loss <= 1e-9 * before:
            break
    return b


def robust_fit_by_symbol(rows: DataFrame, features: list[str], label: str = "close") -> DataFrame:
    """One fit per symbol with the Huber loss, at the scale of the residuals of its least-squares fit.

    ``scale`` is 1.4826 times the median absolute residual; where it is next to 0, the least-squares fit is returned.
    ``n_outliers`` counts rows more than ``BEND`` scales off.  A symbol's rows are its daily series, which one task can hold.
    """
    plain = fit_linear_by_symbol(rows, features, label)
    scored = predict(rows, plain, features).select("symbol", *[F.col(c).cast("double") for c in features], F.col(label).alias("_label"), "prediction")

    def fit(one: pd.DataFrame) -> pd.DataFrame:
        y, x = one["_label"].to_numpy(), one[features].to_numpy(float)
        off = y - one["prediction"].to_numpy()
        scale = 1.4826 * float(np.median(np.abs(off)))
        moved = None
        if scale >= 1e-6:
            # Columns of like size keep the steps exact.
            middle, spread = x.mean(0), x.std(0)
            spread[spread == 0] = 1.0
            whitened = np.column_stack([np.ones(len(x)), (x - middle) / spread])
            b = least_huber(whitened, y, scale, np.linalg.lstsq(whitened, y, rcond=1e-12)[0])
            off = y - whitened @ b
            moved = [float(b[0] - (b[1:] / spread * middle).sum()), *(b[1:] / spread).tolist()]
        outliers = int((np.abs(off) > BEND * scale).sum()) if scale else int((off != 0).sum())
        return pd.DataFrame({"symbol": one["symbol"].iloc[:1], "scale": scale, "n_outliers": outliers, "moved": [moved]})

    robust = scored.groupBy("symbol").applyInPandas(fit, "symbol string, scale double, n_outliers bigint, moved array<double>")
    return plain.join(robust, "symbol").select(
        "symbol", "n_train", F.coalesce(F.col("moved")[0], "intercept").alias("intercept"),
        F.coalesce(F.slice("moved", 2, len(features)), "coefficients").alias("coefficients"), "scale", "n_outliers", "status",
    )
