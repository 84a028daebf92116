"""Profiling jobs over the labelled dataset, and the report job that writes them all."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import features, profile
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import tables


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return features.labelled_dataset(tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir))


def _windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return features.windowed_labelled(tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir))


def station_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dock-total changes per station over the whole stored history."""
    ensure_utc(spark)
    return profile.capacity_changes(features.hourly_state(tables.read_history(spark, data_dir)))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_overview(_labelled(spark, data_dir), _windowed(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    lagged = features.lagged_window_rows(tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir))
    return profile.null_profile(lagged)


def observed_days(spark: SparkSession, data_dir: str, scope: str = "all") -> DataFrame:
    rows = _labelled(spark, data_dir) if scope == "all" else _windowed(spark, data_dir)
    return profile.observed_days(rows)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_days(_labelled(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_counts(_labelled(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_counts(_labelled(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_profile(_labelled(spark, data_dir))


def weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekend_profile(_labelled(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_profile(_labelled(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return profile.correlation_matrix(labelled, profile.station_summary(labelled))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.station_coverage(_labelled(spark, data_dir))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.station_summary(_labelled(spark, data_dir))


def station_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.station_active_days(_windowed(spark, data_dir))


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.station_measures(_labelled(spark, data_dir), _windowed(spark, data_dir))


def describe_station_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.with_all_measures(profile.describe(_measures(spark, data_dir), ["measure"]))


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.with_all_measures(profile.approx_quartiles(_measures(spark, data_dir), ["measure"]))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    per_station = profile.station_measures(labelled, _windowed(spark, data_dir)).filter(
        F.col("measure") != "station_active_days"
    )
    target = labelled.select(
        F.lit("free_bikes_next_hour").alias("measure"), F.col("free_bikes_next_hour").cast("double").alias("value")
    )
    return profile.histogram(per_station.select("measure", "value").unionByName(target))


def transition_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.transition_density(_labelled(spark, data_dir))


def sample_stations(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    return profile.sample_stations(_labelled(spark, data_dir), n, seed)


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return profile.station_series(labelled, profile.sample_stations(labelled))


REPORT_TABLES = {
    "dataset_overview": dataset_overview,
    "null_profile": null_profile,
    "observed_days": observed_days,
    "missing_days": missing_days,
    "daily_counts": daily_counts,
    "hourly_counts": hourly_counts,
    "hourly_profile": hourly_profile,
    "weekend_profile": weekend_profile,
    "weekday_profile": weekday_profile,
    "correlation_matrix": correlation_matrix,
    "station_coverage": station_coverage,
    "station_summary": station_summary,
    "station_active_days": station_active_days,
    "describe_station_measures": describe_station_measures,
    "histograms": histograms,
    "transition_density": transition_density,
    "sample_stations": sample_stations,
    "station_series": station_series,
}


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile table under a new run folder; return (table, rows, path) per table.

    The labelled and windowed rows are written once first and every table is
    computed from those files, so the feature chain runs once for the report.
    """
    ensure_utc(spark)
    run = new_run_dir(spark, "eda_report")
    history, stations = tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir)
    labelled_path, lagged_path = os.path.join(run, "_labelled"), os.path.join(run, "_lagged")
    features.labelled_dataset(history, stations).write.mode("overwrite").parquet(labelled_path)
    features.lagged_window_rows(history, stations).write.mode("overwrite").parquet(lagged_path)
    labelled = spark.read.parquet(labelled_path)
    windowed = features.continuous_window(labelled)
    lagged = spark.read.parquet(lagged_path)
    summary = profile.station_summary(labelled)
    measures = profile.station_measures(labelled, windowed)
    sampled = profile.sample_stations(labelled)
    target = labelled.select(
        F.lit("free_bikes_next_hour").alias("measure"), F.col("free_bikes_next_hour").cast("double").alias("value")
    )
    report = {
        "dataset_overview": profile.dataset_overview(labelled, windowed),
        "null_profile": profile.null_profile(lagged),
        "observed_days": profile.observed_days(labelled),
        "missing_days": profile.missing_days(labelled),
        "daily_counts": profile.daily_counts(labelled),
        "hourly_counts": profile.hourly_counts(labelled),
        "hourly_profile": profile.hourly_profile(labelled),
        "weekend_profile": profile.weekend_profile(labelled),
        "weekday_profile": profile.weekday_profile(labelled),
        "correlation_matrix": profile.correlation_matrix(labelled, summary),
        "station_coverage": profile.station_coverage(labelled),
        "station_summary": summary,
        "station_active_days": profile.station_active_days(windowed),
        "describe_station_measures": profile.with_all_measures(profile.describe(measures, ["measure"])),
        "approx_station_quantiles": profile.with_all_measures(profile.approx_quartiles(measures, ["measure"])),
        "histograms": profile.histogram(
            measures.filter(F.col("measure") != "station_active_days").select("measure", "value").unionByName(target)
        ),
        "transition_density": profile.transition_density(labelled),
        "sample_stations": sampled,
        "station_series": profile.station_series(labelled, sampled),
    }
    written = []
    for name, df in report.items():
        path = os.path.join(run, name)
        df.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "table_name STRING, rows BIGINT, path STRING")
