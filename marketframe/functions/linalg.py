"""Least squares solved inside column expressions.

A linear fit with intercept only needs the means and the population
covariances of the features and the label.  Those are mergeable aggregates,
so a grouped fit is one ``groupBy(...).agg(...)`` with map-side partial
aggregation: a symbol holding a third of all rows still aggregates in parallel
before the shuffle.  The normal equations are then solved per group with a
Gauss-Jordan elimination written as higher-order array functions, so the fit
never leaves the JVM and no Python runs per group.

The system is solved in correlation form (each feature scaled to unit
variance), which keeps volume and prices, orders of magnitude apart, on one
scale.  A pivot whose remaining variance is at most ``PIVOT_TOLERANCE`` of the
feature's own variance means that feature is a linear combination of the
earlier ones (or constant): its coefficient is set to 0, it is dropped from
the remaining equations, and the fit is marked rank deficient.  The fitted
values are still a least-squares solution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIVOT_TOLERANCE = 1e-10


def _mean(i: int) -> str:
    return f"_mx{i}"


def _cov(i: int, j: int) -> str:
    a, b = (i, j) if i <= j else (j, i)
    return f"_cxx{a}_{b}"


def _cov_label(i: int) -> str:
    return f"_cxy{i}"


def moment_aggregations(features: list[str], label: str) -> list[Column]:
    """Aggregations that summarise a group for a least-squares fit."""
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n_train"), F.avg(label).alias("_my")]
    aggs += [F.avg(f).alias(_mean(i)) for i, f in enumerate(features)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(features[i], features[j]).alias(_cov(i, j)))
    aggs += [F.covar_pop(features[i], label).alias(_cov_label(i)) for i in range(k)]
    return aggs


def product_sums(features: list[str], label: str) -> list[Column]:
    """Aggregations like ``moment_aggregations`` that can be added up further; ``summed_moments`` reads the totals."""
    terms = [*features, label]
    pairs = [F.sum(F.col(a) * F.col(b)).alias(f"_p{i}_{j}") for i, a in enumerate(terms) for j, b in enumerate(terms) if j >= i]
    return [F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(terms)], *pairs]


def summed_moments(features: list[str]) -> list[Column]:
    """The moments that ``solve_moments`` needs, from totals of ``product_sums``."""
    k, n = len(features), F.col("_n")
    covariance = lambda i, j: F.col(f"_p{i}_{j}") / n - F.col(f"_s{i}") / n * F.col(f"_s{j}") / n
    return [
        n.alias("n_train"), (F.col(f"_s{k}") / n).alias("_my"), *[(F.col(f"_s{i}") / n).alias(_mean(i)) for i in range(k)],
        *[covariance(i, j).alias(_cov(i, j)) for i in range(k) for j in range(i, k)], *[covariance(i, k).alias(_cov_label(i)) for i in range(k)],
    ]


def _eliminate(k: int):
    """One Gauss-Jordan step on the augmented matrix ``m`` at pivot ``p``."""
    width = k + 1

    def step(m: Column, p: Column) -> Column:
        row_p = m[p]
        pivot = row_p[p]
        independent = F.transform(
            m,
            lambda row, i: F.when(i == p, row).otherwise(
                F.zip_with(row, row_p, lambda a, b: a - row[p] / pivot * b)
            ),
        )
        dependent = F.transform(
            m,
            lambda row, i: F.when(i == p, F.array_repeat(F.lit(0.0), width)).otherwise(
                F.transform(row, lambda a, j: F.when(j == p, F.lit(0.0)).otherwise(a))
            ),
        )
        return F.when(pivot > F.lit(PIVOT_TOLERANCE), independent).otherwise(dependent)

    return step


def solve_moments(moments: DataFrame, features: list[str]) -> DataFrame:
    """Turn one row of moments per group into intercept, coefficients and status."""
    k = len(features)
    scale = [
        F.when(F.col(_cov(i, i)) > 0, F.lit(1.0) / F.sqrt(F.col(_cov(i, i)))).otherwise(F.lit(0.0))
        for i in range(k)
    ]
    rows = [
        F.array(
            *[F.col(_cov(i, j)) * scale[i] * scale[j] for j in range(k)],
            F.col(_cov_label(i)) * scale[i],
        )
        for i in range(k)
    ]
    solved = moments.withColumn("_scale", F.array(*scale)).withColumn(
        "_m",
        F.aggregate(F.sequence(F.lit(0), F.lit(k - 1)), F.array(*rows), _eliminate(k)),
    )
    coefficients = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.when(
            F.col("_m")[i][i] > F.lit(PIVOT_TOLERANCE),
            F.col("_m")[i][F.lit(k)] / F.col("_m")[i][i] * F.col("_scale")[i],
        ).otherwise(F.lit(0.0)),
    )
    deficient = F.exists(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda i: ~(F.col("_m")[i][i] > F.lit(PIVOT_TOLERANCE))
    )
    solved = solved.withColumn("coefficients", coefficients)
    intercept = F.col("_my") - F.aggregate(
        F.sequence(F.lit(0), F.lit(k - 1)),
        F.lit(0.0),
        lambda acc, i: acc + F.col("coefficients")[i] * F.array(*[F.col(_mean(j)) for j in range(k)])[i],
    )
    return solved.withColumn("intercept", intercept).withColumn(
        "status", F.when(deficient, F.lit("rank_deficient")).otherwise(F.lit("ok"))
    )


def dot(coefficients: Column, features: list[str]) -> Column:
    """``coefficients · features`` for an ``array<double>`` of the same length."""
    total = F.lit(0.0)
    for i, f in enumerate(features):
        total = total + coefficients[i] * F.col(f)
    return total
