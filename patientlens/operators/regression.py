"""Least-squares variant of the cost rule.

The fit ``cost ~ a + b * size + c * burden`` is solved from second moments
(means, variances and covariances), which Spark computes in one numerically
stable aggregation pass.  The 2x2 normal equations are solved inside the plan
on that single aggregate row, so nothing is collected; the coefficients and
the residual deviation reach the row-level filter as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative size below which the normal equations count as singular.
SINGULAR_TOLERANCE = 1e-12


def _finite(c: str) -> F.Column:
    col = F.col(c).cast("double")
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def cost_fit(training: DataFrame) -> DataFrame:
    """One row with the coefficients ``_a``, ``_b``, ``_c`` (NULL when not unique)."""
    x1, x2, y = (F.col(c).cast("double") for c in ("TumorSize", "EconomicBurden", "CostUSD"))
    m = training.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"), F.avg(y).alias("_my"),
        F.var_pop(x1).alias("_v11"), F.var_pop(x2).alias("_v22"),
        F.covar_pop(x1, x2).alias("_v12"),
        F.covar_pop(x1, y).alias("_v1y"), F.covar_pop(x2, y).alias("_v2y"),
    )
    det = F.col("_v11") * F.col("_v22") - F.col("_v12") * F.col("_v12")
    scale = F.col("_v11") * F.col("_v22")
    solvable = (F.col("_n") >= 4) & (scale > 0) & (det > F.lit(SINGULAR_TOLERANCE) * scale)
    b = (F.col("_v1y") * F.col("_v22") - F.col("_v2y") * F.col("_v12")) / det
    c = (F.col("_v2y") * F.col("_v11") - F.col("_v1y") * F.col("_v12")) / det
    a = F.col("_my") - b * F.col("_m1") - c * F.col("_m2")
    return m.select(F.when(solvable, a).alias("_a"), F.when(solvable, b).alias("_b"),
                    F.when(solvable, c).alias("_c"))


def cost_regression_outliers(patients: DataFrame, k: float = 2.0) -> DataFrame:
    """Rows whose cost lies more than ``k`` residual deviations above the fit."""
    training = patients.filter(_finite("CostUSD") & _finite("TumorSize") & _finite("EconomicBurden"))
    fit = cost_fit(training)
    a, b, c = (fit.select(name).scalar() for name in ("_a", "_b", "_c"))
    predicted = (a + b * F.col("TumorSize").cast("double")
                 + c * F.col("EconomicBurden").cast("double"))
    scored = training.select(
        F.col("ID").cast("bigint").alias("ID"), F.col("CostUSD").cast("double").alias("CostUSD"),
        predicted.alias("Predicted"),
        (F.col("CostUSD").cast("double") - predicted).alias("Residual"))
    spread = scored.agg(F.stddev_samp("Residual")).scalar()
    # A fit that is not unique gives NULL coefficients, so no row passes.
    return scored.filter(F.col("Residual") > F.lit(float(k)) * spread)
