"""Checks on running jobs: the feed's health, forecast errors, and lags that differ when served."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import DEFAULTS, SERVED_FEATURE_SET
from dockcast.operators import features, ingest, scoring
from dockcast.operators.modeling import predict

HEALTH_COUNTS = ["documents", "bad_documents", "raw_records", "invalid_records", "stations", "new_readings"]


def training_serving_skew(
    history: DataFrame, stations: DataFrame, start: datetime = DEFAULTS.window_start, end: datetime = DEFAULTS.window_end
) -> DataFrame:
    """Per station and lag, how the lags of training rows differ from those of exact hours.

    Training counts lags in rows, serving in hours, so they part after each gap. Exact hours
    are looked up by a range window, which needs no other partitioning than the training rows.
    """
    training = features.training_dataset(history, stations, start, end)
    # a training row has three earlier rows in the window, so its exact hours lie there too
    hourly = features.hourly_state(features.restrict_readings(history, start - timedelta(hours=1), end))
    hour = F.floor(F.unix_seconds("hour_timestamp") / 3600)
    back = lambda k: Window.partitionBy("station_id").orderBy(hour).rangeBetween(-k, -k)
    served = hourly.select("station_id", "hour_timestamp", *[F.max("free_bikes").over(back(k)).alias(f"served_{k}") for k in DEFAULTS.lags])
    pairs = [F.struct(F.lit(k).alias("lag"), F.col(f"free_bikes_t_minus_{k}").alias("trained"), F.col(f"served_{k}").alias("served")) for k in DEFAULTS.lags]
    lagged = training.join(served, ["station_id", "hour_timestamp"]).select("station_id", F.inline(F.array(*pairs)))
    return lagged.groupBy("station_id", "lag").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("served").isNull()).alias("missing"),
        F.count_if(F.col("trained") != F.col("served")).alias("differing"),
        F.avg(F.abs(F.col("trained") - F.col("served"))).alias("mean_abs_difference"),
    )


def feed_health(feed: ingest.ParsedFeed, history: DataFrame) -> DataFrame:
    """Per network and hour of fetching: documents, rejects, stations, new readings and delay.

    Every hour from a network's first document to the latest of any network is a row, so a
    silent feed shows as hours of zeros.
    """
    fetched_hour = F.date_trunc("hour", "fetched_at").alias("hour")
    documents = feed.documents.groupBy("network_id", fetched_hour).agg(
        F.count("*").alias("documents"), F.count_if(F.col("status") == "bad_document").alias("bad_documents")
    )
    networks = feed.documents.select("snapshot_id", "network_id")
    delay = (F.unix_micros("fetched_at") - F.unix_micros("timestamp")) / 1e6
    records = feed.records.join(networks, "snapshot_id").groupBy("network_id", fetched_hour).agg(
        F.count("*").alias("raw_records"),
        F.count_if(~F.col("accepted")).alias("invalid_records"),
        F.count_distinct(F.when(F.col("accepted"), F.col("station_id"))).alias("stations"),
        F.avg(F.when(F.col("accepted"), delay)).alias("mean_delay_seconds"),
    )
    accepted = feed.accepted()
    first = ingest.new_first_records(history, accepted, ingest.reading_spans(accepted))
    added = first.join(feed.documents.select("snapshot_id", "network_id", "fetched_at"), "snapshot_id").groupBy("network_id", fetched_hour).agg(F.count("*").alias("new_readings"))
    latest = feed.documents.agg(F.date_trunc("hour", F.max("fetched_at")).alias("latest"))
    begins = feed.documents.groupBy("network_id").agg(F.date_trunc("hour", F.min("fetched_at")).alias("begin"))
    hours = begins.join(F.broadcast(latest)).select("network_id", F.explode(F.sequence("begin", "latest", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    rows = hours
    for part in (documents, records, added):
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in HEALTH_COUNTS]
    return rows.groupBy("network_id", "hour").agg(*counts, F.max("mean_delay_seconds").alias("mean_delay_seconds"))


def forecast_stations(stations: DataFrame, history: DataFrame, hour: datetime, model: PipelineModel, run_id: str) -> DataFrame:
    """Next-hour forecast of every station from its states at ``hour`` and the three hours before.

    A station without a reading in ``hour``, or in one of those before it, gets a status
    that says so in place of a forecast.
    """
    current = features.hourly_state(features.restrict_readings(history, hour, hour + timedelta(hours=1))).drop("hour_timestamp")
    located = stations.join(current, "station_id", "left").select(
        F.col("station_id").alias("request_id"), "station_id", "name", "latitude", "longitude",
        F.lit(hour).cast("timestamp").alias("resolved_hour"),
        F.col("free_bikes").cast("double").alias("free_bikes_current"), F.col("empty_slots").cast("double").alias("empty_slots_current"),
    )
    present = located.where("free_bikes_current is not null")
    lags = scoring.pivot_lags(scoring.lag_states(scoring.lag_hours(present), history))
    complete = present.join(lags.where(F.size("missing_hours") == 0), "request_id")
    forecasts = predict(model, scoring.served_features(complete), SERVED_FEATURE_SET).select("request_id", "prediction")
    status = F.when(F.col("free_bikes_current").isNull(), "no_current_state").when(F.size("missing_hours") > 0, "missing_history").otherwise("ok")
    return (
        located.join(lags.select("request_id", "missing_hours"), "request_id", "left")
        .join(forecasts, "request_id", "left")
        .select(
            "station_id", "name", F.col("resolved_hour").alias("hour_timestamp"), status.alias("status"),
            F.col("free_bikes_current").cast("int").alias("free_bikes_current"),
            F.col("empty_slots_current").cast("int").alias("empty_slots_current"),
            F.when(F.size("missing_hours") > 0, F.col("missing_hours")).alias("missing_hours"),
            "prediction", F.when(status == "ok", F.lit(run_id)).alias("model_run_id"),
        )
    )


def compared_forecasts(answers: DataFrame, requests: DataFrame, history: DataFrame) -> DataFrame:
    """Each forecast given, with the bikes observed an hour later (null if none were)."""
    given = answers.where("status = 'ok'").join(requests.select("request_id", "free_bikes_current"), "request_id").select(
        "request_id", "station_id", F.to_date("resolved_hour_timestamp").alias("day"),
        (F.col("resolved_hour_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "prediction", "free_bikes_current",
    )
    observed = features.hourly_state(scoring.needed_history(given, history))
    observed = observed.select("station_id", F.col("hour_timestamp").alias("hour"), F.col("free_bikes").cast("double").alias("actual"))
    return given.join(observed, ["station_id", "hour"], "left").select("request_id", "day", "prediction", "actual", "free_bikes_current")


def daily_forecast_errors(compared: DataFrame, training_end: datetime = DEFAULTS.val_end) -> DataFrame:
    """Errors per day beside those of the persistence forecast; days the model learnt from are marked."""
    off, still = F.col("actual") - F.col("prediction"), F.col("actual") - F.col("free_bikes_current")
    errors = compared.groupBy("day").agg(
        F.count("*").alias("answered"), F.count("actual").alias("observed"),
        F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(F.abs(off)).alias("mae"), F.avg(off).alias("bias"),
        F.sqrt(F.avg(still * still)).alias("persistence_rmse"), F.avg(F.abs(still)).alias("persistence_mae"),
    )
    in_training = F.col("day") < F.lit(training_end.date())
    return errors.select("day", in_training.alias("in_training"), *errors.columns[1:])
