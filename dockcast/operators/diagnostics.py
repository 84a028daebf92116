"""Residual analysis: interquartile outlier threshold, outliers, top residuals.

The threshold is one aggregate (a scalar); rows are then filtered against it as
a literal, so no join is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.operators.profile import exact_quantiles

TOP_COLUMNS = [
    "station_id",
    "hour_timestamp",
    "free_bikes_current",
    "free_bikes_next_hour",
    "prediction",
    "residual",
    "abs_residual",
    "hour_of_day",
    "is_weekend",
    "latitude",
    "longitude",
]


def outlier_threshold(residuals: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """q1, q3 (linear interpolation, or approximate with ``approx_accuracy``), iqr and q3 + 1.5 iqr."""
    if approx_accuracy is None:
        q1, q3 = exact_quantiles(residuals, "abs_residual", [0.25, 0.75])
        quartiles = residuals.sparkSession.range(1).select(F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"))
    else:
        q = F.percentile_approx("abs_residual", [0.25, 0.75], approx_accuracy)
        quartiles = residuals.agg(q.alias("_q")).select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    return (
        quartiles
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("threshold", F.col("q3") + 1.5 * F.col("iqr"))
    )


def residual_outliers(residuals: DataFrame) -> DataFrame:
    """Rows strictly above the threshold, with the outlier count and share on every row."""
    threshold = outlier_threshold(residuals).first().threshold
    if threshold is None:
        return residuals.limit(0).withColumns({"outlier_count": F.lit(0).cast("bigint"), "outlier_share": F.lit(None).cast("double")})
    flagged = residuals.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("abs_residual") > F.lit(threshold)).alias("k")
    ).first()
    share = flagged.k / flagged.n if flagged.n else None
    return residuals.filter(F.col("abs_residual") > F.lit(threshold)).withColumns(
        {"outlier_count": F.lit(flagged.k).cast("bigint"), "outlier_share": F.lit(share).cast("double")}
    )


def top_residuals(outliers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest absolute residuals (ties by station, then hour), ranked 1..n."""
    order = [F.col("abs_residual").desc(), F.col("station_id").asc(), F.col("hour_timestamp").asc()]
    top = outliers.orderBy(*order).limit(n)
    # At most n rows remain, so this window over a single partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *TOP_COLUMNS)
