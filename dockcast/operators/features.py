"""Hourly station state and the next-hour training features.

The chain is one lazy plan:

    history -> hourly_state -> enrich_location -> calendar_features -> lead_target
            -> labelled_dataset -> continuous_window -> lag_features -> delta_features
            -> training_dataset

Plan shape. ``hourly_state`` is a hash aggregate on (station, hour) with map-side
partial aggregation, so a station that reports far more often than others is
reduced to at most one row per hour before anything is keyed by station alone.
The windows that follow are partitioned by ``station_id`` and share one exchange;
a station partition holds at most one row per hour of the covered span. The
stations join is left to the planner: it is broadcast only while the stations
table is below the broadcast threshold and becomes a sort-merge join beyond it.
Time windows are applied to the raw readings before aggregating, which reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import DEFAULTS, FEATURE_SETS, TARGET_COLUMN
from dockcast.functions import calendar
from dockcast.schemas import LABELLED_COLUMNS, TRAINING_COLUMNS


def by_station_hour() -> Window:
    """Rows of one station in hour order: the frame of every lead and lag."""
    return Window.partitionBy("station_id").orderBy("hour_timestamp")


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _floor_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def _ceil_hour(value: datetime) -> datetime:
    floor = _floor_hour(value)
    return floor if floor == value else floor + timedelta(hours=1)


def hourly_state(history: DataFrame) -> DataFrame:
    """Latest reading of each station and UTC hour; no averaging, no gap filling."""
    return (
        history.groupBy("station_id", calendar.hour_floor(F.col("timestamp")).alias("hour_timestamp"))
        .agg(
            F.max_by("free_bikes", "timestamp").alias("free_bikes"),
            F.max_by("empty_slots", "timestamp").alias("empty_slots"),
        )
    )


def restrict_readings(history: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """Keep readings in ``[start, end)``; pushed down to the scan."""
    out = history
    if start is not None:
        out = out.filter(F.col("timestamp") >= _ts(start))
    if end is not None:
        out = out.filter(F.col("timestamp") < _ts(end))
    return out


def enrich_location(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join with the stations table: adds each station's current coordinates."""
    coords = stations.select("station_id", "latitude", "longitude")
    return hourly.join(coords, "station_id", "inner")


def calendar_features(located: DataFrame) -> DataFrame:
    """Hour of day, day of week (Sunday = 0) and weekend flag, from ``hour_timestamp`` in UTC."""
    h = F.col("hour_timestamp")
    return located.withColumns(
        {
            "hour_of_day": calendar.hour_of_day(h),
            "day_of_week": calendar.day_of_week(h),
            "is_weekend": calendar.is_weekend(h),
        }
    )


def lead_target(located: DataFrame) -> DataFrame:
    """Hour and free bikes of the station's next observed hour, whatever the gap."""
    return located.withColumns(
        {
            "next_hour_timestamp": F.lead("hour_timestamp").over(by_station_hour()),
            "free_bikes_next": F.lead("free_bikes").over(by_station_hour()),
        }
    )


def label_rows(with_lead: DataFrame) -> DataFrame:
    """Keep rows whose next observed hour is exactly one hour later, renamed to the labelled schema."""
    exact = (F.col("next_hour_timestamp") == F.col("hour_timestamp") + F.expr("INTERVAL 1 HOUR")) & F.col(
        "free_bikes_next"
    ).isNotNull()
    return with_lead.filter(exact).select(
        "station_id",
        "hour_timestamp",
        F.col("free_bikes").alias("free_bikes_current"),
        F.col("empty_slots").alias("empty_slots_current"),
        "latitude",
        "longitude",
        "hour_of_day",
        "day_of_week",
        "is_weekend",
        F.col("free_bikes_next").alias("free_bikes_next_hour"),
    )


def labelled_dataset(
    history: DataFrame,
    stations: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Located hourly states whose next observed hour is exactly one hour later.

    With ``start``/``end`` the readings are first restricted to whole hours from
    ``start`` to one hour past ``end``, which yields exactly the labelled rows with hours
    in ``[start, end)``: the label of an hour needs only the following hour, so nothing
    outside that range can change it.
    """
    if start is not None or end is not None:
        history = restrict_readings(
            history,
            None if start is None else _floor_hour(start),
            None if end is None else _ceil_hour(end) + timedelta(hours=1),
        )
    located = enrich_location(hourly_state(history), stations)
    labelled = label_rows(lead_target(calendar_features(located)))
    if start is not None or end is not None:
        labelled = continuous_window(labelled, start, end)
    return labelled


def continuous_window(labelled: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Half-open ``[start, end)`` filter on ``hour_timestamp``; gaps inside stay."""
    start = DEFAULTS.window_start if start is None else start
    end = DEFAULTS.window_end if end is None else end
    h = F.col("hour_timestamp")
    return labelled.filter((h >= _ts(start)) & (h < _ts(end)))


def windowed_labelled(history: DataFrame, stations: DataFrame, start=None, end=None) -> DataFrame:
    """Labelled rows inside the dataset window (default ``[2026-01-01, 2026-03-16)``)."""
    start = DEFAULTS.window_start if start is None else start
    end = DEFAULTS.window_end if end is None else end
    return labelled_dataset(history, stations, start, end)


def lag_features(rows: DataFrame, lags: tuple[int, ...] = DEFAULTS.lags) -> DataFrame:
    """``free_bikes_t_minus_k``: free bikes k rows back within the station, as DOUBLE.

    Lags count rows, not hours: after a gap the previous row may be many hours old.
    """
    return rows.withColumns(
        {
            f"free_bikes_t_minus_{k}": F.lag("free_bikes_current", k).over(by_station_hour()).cast("double")
            for k in lags
        }
    )


def delta_features(lagged: DataFrame) -> DataFrame:
    """One-step and three-step changes; null where the lag is null."""
    current = F.col("free_bikes_current").cast("double")
    return lagged.withColumns(
        {
            "delta_1h": current - F.col("free_bikes_t_minus_1"),
            "delta_3h": current - F.col("free_bikes_t_minus_3"),
        }
    )


def lagged_window_rows(history: DataFrame, stations: DataFrame, start=None, end=None) -> DataFrame:
    """Window rows with lags and deltas, before rows lacking any are dropped."""
    return delta_features(lag_features(windowed_labelled(history, stations, start, end))).select(*TRAINING_COLUMNS)


def training_dataset(history: DataFrame, stations: DataFrame, start=None, end=None) -> DataFrame:
    """Label, window, lag, delta, then drop rows with any null lag or delta (in that order)."""
    rows = lagged_window_rows(history, stations, start, end)
    return rows.dropna(subset=TRAINING_COLUMNS[len(LABELLED_COLUMNS):])


def capacity_feature(labelled: DataFrame) -> DataFrame:
    """Free bikes plus empty slots of each row; it moves when docks break or are added."""
    return labelled.withColumn("capacity", (F.col("free_bikes_current") + F.col("empty_slots_current")).cast("int"))


def feature_columns(feature_set: str) -> tuple[str, ...]:
    try:
        return FEATURE_SETS[feature_set]
    except KeyError:
        raise ValueError(f"unknown feature set {feature_set!r}; known: {sorted(FEATURE_SETS)}") from None


def with_feature_set_columns(rows: DataFrame, feature_set: str) -> DataFrame:
    """Add any derived column a feature set needs (capacity)."""
    if "capacity" in feature_columns(feature_set) and "capacity" not in rows.columns:
        rows = capacity_feature(rows)
    return rows


def feature_matrix(rows: DataFrame, feature_set: str) -> DataFrame:
    """The named, ordered feature set as ``ARRAY<DOUBLE>`` and the target as ``label``."""
    cols = feature_columns(feature_set)
    rows = with_feature_set_columns(rows, feature_set)
    return rows.select(
        "station_id",
        "hour_timestamp",
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(TARGET_COLUMN).cast("double").alias("label"),
    )
