"""Monitoring jobs over a data folder: feed health, forecasts for the whole network and their errors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.config import DEFAULTS
from dockcast.functions.timestamps import utc_instant
from dockcast.operators import ingest, monitoring
from dockcast.plans import ingest as ingest_jobs
from dockcast.plans import scoring as scoring_jobs
from dockcast.plans.models import served_model
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import tables

FORECAST_COLUMNS = (
    "station_id STRING, name STRING, hour_timestamp TIMESTAMP, status STRING, free_bikes_current INT, "
    "empty_slots_current INT, missing_hours ARRAY<TIMESTAMP>, prediction DOUBLE, model_run_id STRING"
)


def training_serving_skew(
    spark: SparkSession, data_dir: str, start: datetime = DEFAULTS.window_start, end: datetime = DEFAULTS.window_end
) -> DataFrame:
    """How far the lags a model trains on differ from those it is served, per station and lag."""
    ensure_utc(spark)
    return monitoring.training_serving_skew(tables.read_history(spark, data_dir), tables.read_stations(spark, data_dir), start, end)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each network's feed delivers, hour by hour."""
    ensure_utc(spark)
    return monitoring.feed_health(ingest.parse_feed(tables.read_snapshots(spark, data_dir), persist=True), tables.read_history(spark, data_dir))


def forecast_all_stations(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Ingests the feed, then forecasts every station's next hour from the latest fetched one."""
    run_dir = new_run_dir(spark, "forecast_all_stations")
    result = ingest_jobs.ingest_into(spark, data_dir, run_dir)
    latest = tables.read_snapshots(spark, data_dir).agg(F.unix_micros(F.date_trunc("hour", F.max("fetched_at")))).first()[0]
    if latest is None:
        return spark.createDataFrame([], FORECAST_COLUMNS)
    saved = served_model(spark, data_dir, run_id)
    stations, history = ingest_jobs.read_written_stations(spark, result), ingest_jobs.read_written_history(spark, data_dir, result)
    monitoring.forecast_stations(stations, history, utc_instant(latest), saved.load(), saved.run_id).write.parquet(f"{run_dir}/forecasts")
    return spark.read.schema(FORECAST_COLUMNS).parquet(f"{run_dir}/forecasts")


def monitor_forecasts(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Errors of the answered state requests per day, against what was observed an hour later."""
    answers = scoring_jobs.score_station_state(spark, data_dir, run_id)
    compared = monitoring.compared_forecasts(answers, tables.read_state_requests(spark, data_dir), tables.read_history(spark, data_dir))
    path = f"{new_run_dir(spark, 'monitor_forecasts')}/compared"
    compared.write.parquet(path)
    return monitoring.daily_forecast_errors(spark.read.schema(compared.schema).parquet(path))
