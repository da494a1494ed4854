"""Linear models for many symbols at once, scoring and error metrics.

A model is a row: ``symbol, n_train, intercept, coefficients, status``.  Fits
are grouped aggregations (see ``marketframe.functions.linalg``), so one job
fits every symbol whatever their number, with no loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.linalg import dot, moment_aggregations, solve_moments
from marketframe.operators.features import SAME_DAY_FEATURES

MODEL_COLUMNS = ["n_train", "intercept", "coefficients", "status"]


def training_frame(df: DataFrame, features: list[str], label: str, keep: list[str] | None = None) -> DataFrame:
    """Model inputs with the target renamed ``label``; ``keep`` columns ride along."""
    keep = keep if keep is not None else [c for c in ("symbol", "date") if c in df.columns]
    return df.select(*keep, *features, F.col(label).alias("label"))


def drop_unlabelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows that have a label."""
    return df.where(F.col(label).isNotNull())


def fit_linear_by_symbol(
    df: DataFrame,
    features: list[str] | None = None,
    label: str = "close",
    by: list[str] | None = None,
) -> DataFrame:
    """One least-squares fit with intercept per group (``symbol`` by default).

    Rows with a null feature or label are left out so that every moment of a
    group uses the same rows.  Groups without rows get no model.
    """
    features = features or SAME_DAY_FEATURES
    by = ["symbol"] if by is None else by
    incomplete = F.lit(False)
    for c in features + [label]:
        incomplete = incomplete | F.col(c).isNull()
    complete = df.where(~incomplete)
    moments = complete.groupBy(*by).agg(*moment_aggregations(features, label)).where(F.col("n_train") > 0)
    return solve_moments(moments, features).select(*by, *MODEL_COLUMNS)


def fit_linear(df: DataFrame, features: list[str] | None = None, label: str = "close") -> DataFrame:
    """One least-squares fit with intercept over all rows: a single model row."""
    return fit_linear_by_symbol(df, features, label, by=[])


def predict(
    df: DataFrame,
    models: DataFrame,
    features: list[str] | None = None,
    by: list[str] | None = None,
    output: str = "prediction",
) -> DataFrame:
    """Add ``prediction`` = intercept + coefficients · features; null without a model.

    The models table has one row per symbol.  It is not forced into a
    broadcast: adaptive execution broadcasts it only when its measured size is
    under the threshold and otherwise keeps a sort-merge join.
    """
    features = features or SAME_DAY_FEATURES
    by = ["symbol"] if by is None else by
    m = models.select(*by, F.col("intercept").alias("_b0"), F.col("coefficients").alias("_b"))
    if by:
        joined = df.join(m, by, "left")
    else:
        # A global model is exactly one row, so broadcasting it is bounded.
        joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(m.withColumn("_one", F.lit(1))), "_one", "left")
        joined = joined.drop("_one")
    return joined.withColumn(output, F.col("_b0") + dot(F.col("_b"), features)).drop("_b0", "_b")


def model_coefficients(models: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per (symbol, term): the intercept and each named coefficient."""
    features = features or SAME_DAY_FEATURES
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value")),
        *[
            F.struct(F.lit(f).alias("term"), F.col("coefficients")[i].alias("value"))
            for i, f in enumerate(features)
        ],
    )
    return models.select("symbol", F.inline(terms))


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Add ``residual`` = label - prediction."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def rmse(scored: DataFrame, by: list[str] | None = None, label: str = "label",
         prediction: str = "prediction") -> DataFrame:
    """Root mean squared error per group."""
    by = ["symbol"] if by is None else by
    return error_metrics(scored, by, label, prediction).select(*by, "rmse")


def mae(scored: DataFrame, by: list[str] | None = None, label: str = "label",
        prediction: str = "prediction") -> DataFrame:
    """Mean absolute error per group."""
    by = ["symbol"] if by is None else by
    return error_metrics(scored, by, label, prediction).select(*by, "mae")


def r2(scored: DataFrame, by: list[str] | None = None, label: str = "label",
       prediction: str = "prediction") -> DataFrame:
    """Coefficient of determination per group; null when the labels do not vary."""
    by = ["symbol"] if by is None else by
    return error_metrics(scored, by, label, prediction).select(*by, "r2")


def assemble_features(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Pack feature columns into one ML vector column, in order, for MLlib estimators.

    Rows with a null feature are dropped (``handleInvalid="skip"``), the same
    rows the grouped fit leaves out.
    """
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="skip").transform(df)


def error_metrics(scored: DataFrame, by: list[str] | None = None, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R² per group in one aggregation; R² is null when the labels do not vary."""
    by = ["symbol"] if by is None else by
    e = F.col(label) - F.col(prediction)
    rows = scored.where(F.col(prediction).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    return agg.select(
        *by,
        "n",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )
