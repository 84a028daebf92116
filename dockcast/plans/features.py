"""Feature jobs: each reads a data folder and returns one table of the feature chain."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.config import SERVED_FEATURE_SET
from dockcast.operators import features, integrity
from dockcast.schemas import TRAINING_COLUMNS
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with their declared types."""
    ensure_utc(spark)
    return tables.table_scan(spark, data_dir)


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null, range and reference violations of the stored tables."""
    history, stations = _inputs(spark, data_dir)
    return integrity.integrity_check(stations, history)


def hourly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    history, _ = _inputs(spark, data_dir)
    return features.hourly_state(history)


def enrich_location(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    return features.enrich_location(features.hourly_state(history), stations)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    located = features.enrich_location(features.hourly_state(history), stations)
    return features.calendar_features(located).select(
        "station_id", "hour_timestamp", "hour_of_day", "day_of_week", "is_weekend"
    )


def lead_target(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    located = features.enrich_location(features.hourly_state(history), stations)
    return features.lead_target(located).select(
        "station_id", "hour_timestamp", "free_bikes", "next_hour_timestamp", "free_bikes_next"
    )


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    return features.labelled_dataset(history, stations)


def continuous_window(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    return features.windowed_labelled(history, stations)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    lagged = features.lag_features(features.windowed_labelled(history, stations))
    return lagged.select(
        "station_id",
        "hour_timestamp",
        "free_bikes_current",
        "free_bikes_t_minus_1",
        "free_bikes_t_minus_2",
        "free_bikes_t_minus_3",
    )


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    return features.lagged_window_rows(history, stations).select("station_id", "hour_timestamp", "delta_1h", "delta_3h")


def capacity_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    return features.capacity_feature(features.labelled_dataset(history, stations)).select(
        "station_id", "hour_timestamp", "capacity"
    )


def write_training_table(training: DataFrame, path: str) -> DataFrame:
    """Write the training table as Parquet and return it read back (this also cuts lineage)."""
    training.select(*TRAINING_COLUMNS).write.mode("overwrite").parquet(path)
    return training.sparkSession.read.parquet(path)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model training table, write it under the work folder and return it."""
    history, stations = _inputs(spark, data_dir)
    out = os.path.join(new_run_dir(spark, "training_dataset"), "training")
    return write_training_table(features.training_dataset(history, stations), out)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as a lazy plan, without writing it."""
    history, stations = _inputs(spark, data_dir)
    return features.training_dataset(history, stations)


def feature_matrix(spark: SparkSession, data_dir: str, feature_set: str = SERVED_FEATURE_SET) -> DataFrame:
    """The named feature set as an ordered ``ARRAY<DOUBLE>`` with its target."""
    history, stations = _inputs(spark, data_dir)
    if feature_set == SERVED_FEATURE_SET:
        rows = features.training_dataset(history, stations)
    else:
        rows = features.windowed_labelled(history, stations)
    return features.feature_matrix(rows, feature_set)


def training_rows_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    history, stations = _inputs(spark, data_dir)
    return features.capacity_feature(features.windowed_labelled(history, stations)).withColumn(
        "capacity", F.col("capacity").cast("int")
    )
