"""Regression metrics as one aggregation: RMSE, MAE and R-squared.

R-squared is ``1 - SSE / SST`` with ``SST = n * var_pop(y)``. A constant target
has no variance: R-squared is then 1 when every prediction is exact and 0
otherwise. An empty set gives null metrics. Nothing here divides by zero under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_columns(label: str = "label", prediction: str = "prediction") -> list[Column]:
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    r2 = F.when(n == 0, F.lit(None)).when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return [
        n.cast("bigint").alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        r2.cast("double").alias("r2"),
    ]


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse, mae, r2."""
    return scored.agg(*metric_columns(label, prediction))


def regression_metrics_by(
    scored: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Metrics per group (split, fold, model, ...)."""
    return scored.groupBy(*keys).agg(*metric_columns(label, prediction))
