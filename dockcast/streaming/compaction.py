"""Compaction of a long-running ingestion: many batch folders become one version of the tables.

Each batch reads what all earlier batches left, so an old stream gets slower. Compacting it
between two runs folds the batches into a new version of ``stations``, ``history`` and
``hourly_state``; the stream then goes on from there with the same checkpoint.

History and hourly state are kept by UTC date. A version writes only the dates that batches
have added readings to, and its record names the folder that holds each date:

    <store>/stations/<version>/
    <store>/history/<version>/date=<date>/        the dates written anew in this version
    <store>/hourly_state/<version>/date=<date>/
    <store>/later/<version>/                      state of the batches after it
    <store>/versions/<version>/                   its record; there once the version is complete
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockcast import schemas
from dockcast.sources import tables
from dockcast.streaming.ingest_stream import IngestState, hourly_partials, merge_hourly_partials

VERSION = "version STRING, written_at DOUBLE, dates MAP<STRING, STRING>"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows whose date is null
HOURLY_STATE = "station_id STRING, hour_timestamp TIMESTAMP, free_bikes INT, empty_slots INT"


def _read_dates(spark: SparkSession, folder: str, schema: T.StructType | str, dates: dict[str, str]) -> DataFrame:
    """The rows of ``dates``, each from the version that wrote it last; no other folder is listed."""
    paths = [f"{folder}/{version}/date={date}" for date, version in sorted(dates.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write_dates(rows: DataFrame, at: str, folder: str) -> None:
    """Writes ``rows`` by date. Ranges of time keep files few, and split a date with very many rows."""
    dated = rows.withColumn("date", F.to_date(at)).repartitionByRange(at, "station_id")
    dated.write.partitionBy("date").parquet(folder)


class CompactedState(IngestState):
    """An ingestion that goes on from one version of the tables in ``store``."""

    def __init__(self, spark: SparkSession, store: str, version: Row):
        super().__init__(spark, f"{store}/later/{version.version}", f"{store}/stations/{version.version}", f"{store}/history")
        self.store, self.dates = store, version.dates

    def base_readings(self, spans: list[tuple] | None = None) -> DataFrame:
        if spans is None:
            return _read_dates(self.spark, self.base_history, schemas.HISTORY, self.dates)
        days = [(first.date().isoformat(), last.date().isoformat()) for first, last in spans]
        needed = {date: version for date, version in self.dates.items() if any(first <= date <= last for first, last in days)}
        return _read_dates(self.spark, self.base_history, schemas.HISTORY, needed).filter(tables.within_spans(F.col("timestamp"), spans))


def compact(state: IngestState, store: str) -> CompactedState:
    """Writes a new version of the tables under ``store`` and returns the state that goes on from it.

    A state that came from the same store has only those dates written again that its batches
    added readings to; any other state has all. Readers find a version only once it is complete.
    Run it while the stream is stopped. A last batch that Spark then repeats adds nothing, as
    its readings are stored already.
    """
    spark, version = state.spark, uuid.uuid4().hex
    dates, readings = {}, None
    if isinstance(state, CompactedState) and state.store == store:
        dates, added = dict(state.dates), state.added_readings()
        if added is not None:
            changed = {str(row.date or NO_DATE) for row in added.select("date").distinct().collect()}
            stored = _read_dates(spark, state.base_history, schemas.HISTORY, {date: dates[date] for date in changed & dates.keys()})
            readings = stored.unionByName(added.select(*schemas.HISTORY.fieldNames()))
    else:
        readings = state.history_before()
    if readings is not None:
        _write_dates(readings, "timestamp", f"{store}/history/{version}")
        written = spark.read.schema(schemas.HISTORY_PARTITIONED).parquet(f"{store}/history/{version}")
        _write_dates(merge_hourly_partials(hourly_partials(written)), "hour_timestamp", f"{store}/hourly_state/{version}")
        dates |= {str(row.date or NO_DATE): version for row in written.select("date").distinct().collect()}
    state.stations_before().write.parquet(f"{store}/stations/{version}")
    arrivals = state.arrivals_before()
    if arrivals is not None:  # kept as those of a batch before all others
        arrivals.write.parquet(f"{store}/later/{version}/arrivals/batch=-1")
    record = spark.createDataFrame([(version, time.time(), dates)], VERSION)
    record.coalesce(1).write.json(f"{store}/versions/{version}")
    return CompactedState(spark, store, record.first())


def _latest(spark: SparkSession, store: str) -> Row:
    return spark.read.schema(VERSION).json(f"{store}/versions/*").orderBy(F.desc("written_at")).first()


def latest_state(spark: SparkSession, store: str) -> CompactedState:
    """The state that goes on from the version completed last, for a stream started anew."""
    return CompactedState(spark, store, _latest(spark, store))


def read_latest(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of the version completed last, by name."""
    latest = _latest(spark, store)
    return {
        "stations": spark.read.schema(schemas.STATIONS).parquet(f"{store}/stations/{latest.version}"),
        "history": _read_dates(spark, f"{store}/history", schemas.HISTORY, latest.dates),
        "hourly_state": _read_dates(spark, f"{store}/hourly_state", HOURLY_STATE, latest.dates),
    }


def station_activity(stations: DataFrame, history: DataFrame, hourly_state: DataFrame) -> DataFrame:
    """Each station with its number of readings and hours, its latest reading and its hourly mean.

    A station without readings has 0 of both and nulls for the rest; readings of unknown
    stations give no row.
    """
    read = history.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("free_bikes", "timestamp").alias("free_bikes"),
        F.max_by("empty_slots", "timestamp").alias("empty_slots"),
    )
    hourly = hourly_state.groupBy("station_id").agg(F.count("*").alias("hours"), F.avg("free_bikes").alias("mean_hourly_free_bikes"))
    joined = stations.join(read, "station_id", "left").join(hourly, "station_id", "left").fillna(0, ["readings", "hours"])
    return joined.select(
        "station_id", "name", "latitude", "longitude", "readings", "last_timestamp", "free_bikes", "empty_slots", "hours", "mean_hourly_free_bikes"
    )
