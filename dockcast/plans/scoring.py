"""Scoring jobs over the request tables, using the saved served model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import scoring
from dockcast.plans.models import served_model
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import tables


def resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All state requests, parsed and looked up once, as a table in the shared folder."""
    ensure_utc(spark)
    resolved = scoring.resolve_requests(tables.read_state_requests(spark, data_dir), tables.read_stations(spark, data_dir))
    path = f"{new_run_dir(spark, 'resolved-requests')}/requests"
    resolved.write.parquet(path)
    return spark.read.schema(resolved.schema).parquet(path)


def normalize_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return scoring.normalize_hour(tables.read_state_requests(spark, data_dir)).select(
        "request_id", "hour_timestamp", "resolved_hour"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return scoring.validate_requests(
        tables.read_vector_requests(spark, data_dir), tables.read_state_requests(spark, data_dir)
    )


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    resolved = scoring.resolve_requests(tables.read_state_requests(spark, data_dir), tables.read_stations(spark, data_dir))
    return resolved.filter("valid").select("request_id", "station_id", "found", "latitude", "longitude")


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    lags = scoring.lag_hours(resolved_requests(spark, data_dir).filter("found"))
    states = scoring.lag_states(lags, tables.read_history(spark, data_dir))
    return states.filter(F.col("free_bikes").isNotNull()).select(
        "request_id", F.col("lag").cast("int").alias("lag"), "hour", "free_bikes"
    )


def missing_lag_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = scoring.classified_requests(resolved_requests(spark, data_dir), tables.read_history(spark, data_dir))
    return classified.filter("status = 'missing_history'").select("request_id", "missing_hours")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = scoring.classified_requests(resolved_requests(spark, data_dir), tables.read_history(spark, data_dir))
    return scoring.served_features(classified.filter("status = 'ok'"))


def score_vectors(spark: SparkSession, data_dir: str, run_id: str | None = None, train_missing: bool = True) -> DataFrame:
    """Score every vector request with a saved model: that of ``run_id``, or the current one."""
    ensure_utc(spark)
    saved = served_model(spark, data_dir, run_id, train_missing)
    return scoring.score_vectors(
        tables.read_vector_requests(spark, data_dir), saved.load(), saved.run_id, saved.run_name
    )


def score_station_state(spark: SparkSession, data_dir: str, run_id: str | None = None, train_missing: bool = True) -> DataFrame:
    """Answer every station-state request against the stored history with a saved model."""
    saved = served_model(spark, data_dir, run_id, train_missing)
    return scoring.score_resolved(resolved_requests(spark, data_dir), tables.read_history(spark, data_dir), saved.load(), saved.run_id, saved.run_name)
