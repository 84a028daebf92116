"""Split and evaluation jobs that need no fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import features, metrics, splits
from dockcast.session import ensure_utc
from dockcast.sources import tables


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return features.training_dataset(tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir))


def _windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return features.windowed_labelled(tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str, rows: str = "training") -> DataFrame:
    """Size and time bounds of train, val and test over the training table (or the window rows)."""
    source = _training(spark, data_dir) if rows == "training" else _windowed(spark, data_dir)
    return splits.chronological_split(source)


def development_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.development_set(_training(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    dev, n = splits.development_set_and_size(_training(spark, data_dir))
    folded, _ = splits.time_series_folds(dev, n=n)
    return folded.select("station_id", "hour_timestamp", "position", "validate_fold")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast (next hour = current) scored on each split of the training table."""
    scored = splits.with_split(_training(spark, data_dir))
    per_split = metrics.regression_metrics_by(scored, ["split"], "free_bikes_next_hour", "free_bikes_current")
    names = spark.createDataFrame([(s,) for s in splits.SPLITS], "split STRING")
    return names.join(per_split, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "rmse", "mae", "r2"
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive forecast scored on the validation split of the window rows."""
    val = splits.split_rows(_windowed(spark, data_dir), "val")
    scored = metrics.regression_metrics(val, "free_bikes_next_hour", "free_bikes_current")
    return scored.select(F.lit("persistence").alias("model_name"), "rows", "rmse", "mae", "r2")
