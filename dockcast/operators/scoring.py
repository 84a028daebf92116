"""Request validation, point-in-time feature lookup and scoring.

A state request names a station, a time and the current counts. Its features
are rebuilt from exact hours: the latest reading of each of the three hours
before the request's hour. No earlier reading stands in for a missing hour.

Plan shape: ``resolve_requests`` parses and looks up each request once; jobs keep its
result, as the steps after it read it more than once. Each request is then expanded to its
three lag hours and left-joined to the hourly state on ``(station_id, hour)``; one
aggregation per request pivots the lags and lists the missing hours. The history read for
the lookup is limited to the days the requested lag hours fall on, and their span reaches
the history scan as a pushed filter; the hourly state is computed only there. Where a stored
table of station-hours is given instead of readings, only the requests are shuffled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.config import FEATURE_SETS, SERVED_FEATURE_SET
from dockcast.functions import calendar
from dockcast.functions.timestamps import normalize_hour as normalize_hour_expr
from dockcast.functions.timestamps import utc_instant
from dockcast.operators.features import hourly_state
from dockcast.operators.modeling import predict
from dockcast.sources.station_hours import StationHours

LAGS = (1, 2, 3)
VECTOR_FEATURES = list(FEATURE_SETS[SERVED_FEATURE_SET])
NON_NEGATIVE = ["free_bikes_current", "empty_slots_current", "free_bikes_t_minus_1", "free_bikes_t_minus_2", "free_bikes_t_minus_3"]


def _count_ok(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def normalize_hour(state_requests: DataFrame) -> DataFrame:
    """Each request's time text and the UTC hour it resolves to (null when not accepted)."""
    return state_requests.withColumn("resolved_hour", normalize_hour_expr(F.col("hour_timestamp")))


def vector_valid() -> Column:
    """All eleven features present, counts and lags >= 0 and not NaN, hour in 0..23."""
    cond = F.lit(True)
    for c in VECTOR_FEATURES:
        cond = cond & F.col(c).isNotNull()
    for c in NON_NEGATIVE:
        cond = cond & _count_ok(F.col(c))
    cond = cond & F.col("hour_of_day").between(0, 23)
    return F.coalesce(cond, F.lit(False))


def state_valid() -> Column:
    """Station present (any text), time resolved, both counts >= 0 and not NaN."""
    cond = (
        F.col("station_id").isNotNull()
        & F.col("resolved_hour").isNotNull()
        & _count_ok(F.col("free_bikes_current"))
        & _count_ok(F.col("empty_slots_current"))
    )
    return F.coalesce(cond, F.lit(False))


def validate_requests(vector_requests: DataFrame, state_requests: DataFrame) -> DataFrame:
    vectors = vector_requests.select(F.lit("vector").alias("kind"), "request_id", vector_valid().alias("valid"))
    states = normalize_hour(state_requests).select(F.lit("state").alias("kind"), "request_id", state_valid().alias("valid"))
    return vectors.unionByName(states)


def station_lookup(valid_state: DataFrame, stations: DataFrame) -> DataFrame:
    """Exact-id lookup of each request's station coordinates; ``found`` says whether it exists."""
    coords = stations.select("station_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.lit(True).alias("_found"))
    return (
        valid_state.join(coords, "station_id", "left")
        .withColumn("found", F.coalesce(F.col("_found"), F.lit(False)))
        .withColumnRenamed("_lat", "latitude")
        .withColumnRenamed("_lon", "longitude")
        .drop("_found")
    )


def lag_hours(found: DataFrame) -> DataFrame:
    """One row per request and lag k with the required hour ``resolved_hour - k hours``."""
    return found.select(
        "request_id",
        "station_id",
        "resolved_hour",
        F.explode(F.array(*[F.lit(k) for k in LAGS])).alias("lag"),
    ).withColumn("hour", F.col("resolved_hour") - F.make_dt_interval(F.lit(0), F.col("lag")))


def needed_history(offsets: DataFrame, history: DataFrame) -> DataFrame:
    """Readings of the days that the required hours fall on.

    The span from the first to the last required hour reaches the scan as a pushed filter; the
    days between them that no request needs are dropped there. Only the days reach the driver,
    which the span of the requests bounds. Without any required hour nothing is read.
    """
    hours = offsets.agg(F.unix_micros(F.min("hour")), F.unix_micros(F.max("hour")), F.collect_set(F.to_date("hour")))
    first, last, days = hours.first()
    if first is None:
        return history.limit(0)
    ts = F.col("timestamp")
    within = history.filter((ts >= F.lit(utc_instant(first))) & (ts < F.lit(utc_instant(last) + timedelta(hours=1))))
    return within.filter(F.to_date("timestamp").isin(days))


def needed_hours(offsets: DataFrame, hours: StationHours) -> DataFrame:
    """Stored station-hours from the first to the last required hour."""
    first, last = offsets.agg(F.unix_micros(F.min("hour")), F.unix_micros(F.max("hour"))).first()
    return hours.read().filter(F.col("hour_timestamp").between(F.lit(utc_instant(first)), F.lit(utc_instant(last))))


def lag_states(offsets: DataFrame, history: DataFrame | StationHours) -> DataFrame:
    """Each required (request, lag, hour) with the hour's latest free bikes, or null when absent.

    ``history`` is a table of readings or the stored station-hours made from one.
    """
    stored = isinstance(history, StationHours)
    hourly = (needed_hours(offsets, history) if stored else hourly_state(needed_history(offsets, history))).select(
        "station_id", F.col("hour_timestamp").alias("hour"), F.col("free_bikes").cast("double").alias("free_bikes")
    )
    return offsets.join(hourly, ["station_id", "hour"], "left")


def pivot_lags(states: DataFrame) -> DataFrame:
    """Per request: the three lag values and the missing hours, newest first."""
    aggs = [F.max(F.when(F.col("lag") == k, F.col("free_bikes"))).alias(f"free_bikes_t_minus_{k}") for k in LAGS]
    missing = F.sort_array(F.collect_list(F.when(F.col("free_bikes").isNull(), F.col("hour"))), asc=False)
    return states.groupBy("request_id").agg(*aggs, missing.alias("missing_hours"))


def served_features(requests: DataFrame, *others: Column | str) -> DataFrame:
    """The eleven served features of requests with their station and lag values; ``others`` stay."""
    h, current = F.col("resolved_hour"), F.col("free_bikes_current")
    return requests.select(
        "request_id",
        "station_id",
        h.alias("hour_timestamp"),
        "free_bikes_current",
        "empty_slots_current",
        calendar.hour_of_day(h).alias("hour_of_day"),
        calendar.is_weekend(h).alias("is_weekend"),
        "latitude",
        "longitude",
        *(f"free_bikes_t_minus_{k}" for k in LAGS),
        (current - F.col("free_bikes_t_minus_1")).alias("delta_1h"),
        (current - F.col("free_bikes_t_minus_3")).alias("delta_3h"),
        *others,
    )


def tag_predictions(scored: DataFrame, run_id: str, run_name: str) -> DataFrame:
    return scored.withColumns(
        {
            "model_run_id": F.lit(run_id),
            "model_run_name": F.lit(run_name),
            "feature_set_name": F.lit(SERVED_FEATURE_SET),
        }
    )


def score_vectors(vector_requests: DataFrame, model: PipelineModel, run_id: str, run_name: str) -> DataFrame:
    """Prediction for valid vector requests; ``invalid_request`` rows carry nulls."""
    checked = vector_requests.withColumn("_valid", vector_valid())
    ok = predict(model, checked.filter("_valid"), SERVED_FEATURE_SET)
    ok = tag_predictions(ok, run_id, run_name).select(
        "request_id", F.lit("ok").alias("status"), "prediction", "model_run_id", "model_run_name", "feature_set_name"
    )
    bad = checked.filter(~F.col("_valid")).select(
        "request_id",
        F.lit("invalid_request").alias("status"),
        F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("string").alias("model_run_id"),
        F.lit(None).cast("string").alias("model_run_name"),
        F.lit(None).cast("string").alias("feature_set_name"),
    )
    return ok.unionByName(bad)


STATE_ANSWER_COLUMNS = [
    "request_id",
    "status",
    "station_id",
    "resolved_hour_timestamp",
    "missing_hours",
    "prediction",
    "model_run_id",
    "model_run_name",
    "feature_set_name",
]


def resolve_requests(state_requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Every request with its hour, whether it is ``valid``, and its station if that is ``found``."""
    checked = normalize_hour(state_requests).withColumn("valid", state_valid())
    columns = ["request_id", "station_id", "resolved_hour", "free_bikes_current", "empty_slots_current", "valid"]
    return station_lookup(checked.select(*columns), stations).withColumn("found", F.col("valid") & F.col("found"))


def classified_requests(resolved: DataFrame, history: DataFrame | StationHours) -> DataFrame:
    """Adds to each resolved request its lag values, its missing hours and its ``status``."""
    lags = pivot_lags(lag_states(lag_hours(resolved.filter("found")), history))
    status = (
        F.when(~F.col("valid"), "invalid_request")
        .when(~F.col("found"), "station_not_found")
        .when(F.size("missing_hours") > 0, "missing_history")
        .otherwise("ok")
    )
    return resolved.join(lags, "request_id", "left").withColumn("status", status)


def resolve_state_requests(state_requests: DataFrame, stations: DataFrame, history: DataFrame | StationHours) -> tuple[DataFrame, DataFrame]:
    """All requests with their status, and the rebuilt features of those that are ``ok``."""
    classified = classified_requests(resolve_requests(state_requests, stations), history)
    return classified, served_features(classified.filter("status = 'ok'"))


def score_resolved(resolved: DataFrame, history: DataFrame | StationHours, model: PipelineModel, run_id: str, run_name: str) -> DataFrame:
    """One answer per resolved request: a prediction, or the first error that applies.

    The model sees every row, with zeros in place of features that a request lacks, so that the
    history is looked up in one pass; only ``ok`` requests keep their prediction.
    """
    ok, hour = F.col("status") == "ok", F.when(F.col("valid"), F.col("resolved_hour"))
    rows = served_features(classified_requests(resolved, history), "status", "missing_hours", hour.alias("resolved_hour_timestamp"))
    filled = {c: F.when(ok, F.col(c)).otherwise(F.lit(0).cast(rows.schema[c].dataType)) for c in VECTOR_FEATURES if c != "is_weekend"}
    filled["is_weekend"] = F.coalesce(ok & F.col("is_weekend"), F.lit(False))
    tags = {"model_run_id": run_id, "model_run_name": run_name, "feature_set_name": SERVED_FEATURE_SET}
    answers = predict(model, rows.withColumns(filled), SERVED_FEATURE_SET)
    answers = answers.withColumns({"prediction": F.when(ok, F.col("prediction"))} | {c: F.when(ok, F.lit(v)) for c, v in tags.items()})
    missing = F.when(F.col("status") == "missing_history", F.col("missing_hours"))
    return answers.withColumn("missing_hours", missing).select(*STATE_ANSWER_COLUMNS)


def score_station_state(
    state_requests: DataFrame,
    stations: DataFrame,
    history: DataFrame | StationHours,
    model: PipelineModel,
    run_id: str,
    run_name: str,
) -> DataFrame:
    """Answers requests as they came; ``score_resolved`` takes those resolved before."""
    return score_resolved(resolve_requests(state_requests, stations), history, model, run_id, run_name)
