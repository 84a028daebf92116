"""Ingestion jobs: quarantine, station upsert, history append and the summary report.

Tables are written as new versions under a run folder, never in place:

    <run>/quarantine/          rejected documents and records with their error code
    <run>/stations/            the full upserted stations table (written first)
    <run>/history/date=.../    only the readings this run adds, partitioned by UTC date

The stored history is then the base table plus every appended folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.operators import features, ingest
from dockcast.plans.features import write_training_table
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import snapshots as snap
from dockcast.sources import tables

SUMMARY_COLUMNS = [
    "documents",
    "bad_documents",
    "raw_records",
    "valid_records",
    "invalid_records",
    "stations_total",
    "observations_inserted",
]


@dataclass
class IngestResult:
    counts: dict[str, int]
    stations_path: str
    history_increment_path: str
    quarantine_path: str


def ingest_batch(
    snapshots: DataFrame,
    stations: DataFrame,
    history: DataFrame | Callable[[list[tuple]], DataFrame],
    stations_out: str,
    history_out: str,
    quarantine_out: str,
    applied_arrivals: DataFrame | None = None,
    arrivals_out: str | None = None,
    report_out: str | None = None,
) -> IngestResult:
    """Ingest one batch of snapshots against the given tables and write the three outputs.

    Every output folder is overwritten as a whole, so re-running a batch (after a
    failure) replaces its earlier partial output instead of adding to it. A stream
    passes the arrival keys stations were last updated from (``applied_arrivals``)
    and collects this batch's (``arrivals_out``), so that redelivered old documents
    never overwrite newer station values. ``history`` may also be a reader taking
    the spans of time that hold the incoming readings, so that a partitioned
    store reads only the dates it needs for the anti-join. ``report_out`` gets one row
    per document with what it contributed.
    """
    spark = snapshots.sparkSession
    feed = ingest.parse_feed(snapshots, persist=True)
    try:
        ingest.quarantine(feed).write.mode("overwrite").parquet(quarantine_out)
        accepted = feed.accepted()
        ingest.upsert_stations(stations, accepted, applied_arrivals).write.mode("overwrite").parquet(stations_out)
        if arrivals_out is not None:
            ingest.latest_station_records(accepted, applied_arrivals).select("station_id", "arrival").write.mode(
                "overwrite"
            ).parquet(arrivals_out)
        spans = ingest.reading_spans(accepted)
        stored = history(spans) if callable(history) else history
        added = ingest.new_readings(stored, accepted, spans)
        tables.with_date_partition(added).write.mode("overwrite").partitionBy("date").parquet(history_out)
        if report_out is not None:
            ingest.document_report(feed, stored, spans).write.mode("overwrite").parquet(report_out)
        counts = ingest.summary_counts(feed)
    finally:
        feed.unpersist()
    counts["stations_total"] = spark.read.schema(schemas.STATIONS).parquet(stations_out).count()
    counts["observations_inserted"] = spark.read.schema(schemas.HISTORY_PARTITIONED).parquet(history_out).count()
    return IngestResult(counts, stations_out, history_out, quarantine_out)


def ingest_into(spark: SparkSession, data_dir: str, run_dir: str) -> IngestResult:
    """Ingest every landed snapshot of ``data_dir`` against its stored tables into ``run_dir``."""
    ensure_utc(spark)
    return ingest_batch(
        tables.read_snapshots(spark, data_dir),
        tables.read_stations(spark, data_dir),
        tables.read_history(spark, data_dir),
        os.path.join(run_dir, "stations"),
        os.path.join(run_dir, "history"),
        os.path.join(run_dir, "quarantine"),
    )


def read_written_stations(spark: SparkSession, result: IngestResult) -> DataFrame:
    return spark.read.schema(schemas.STATIONS).parquet(result.stations_path)


def read_written_history(spark: SparkSession, data_dir: str, result: IngestResult) -> DataFrame:
    """Stored history after the run: the base table plus the appended readings."""
    return tables.read_history_paths(
        spark, [tables.table_path(data_dir, "availability_history"), result.history_increment_path]
    )


def summary_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    schema = ", ".join(f"{c} BIGINT" for c in SUMMARY_COLUMNS)
    return spark.createDataFrame([tuple(int(counts[c]) for c in SUMMARY_COLUMNS)], schema)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed documents, write the new tables and report the summary counts."""
    result = ingest_into(spark, data_dir, new_run_dir(spark, "ingest_snapshots"))
    return summary_frame(spark, result.counts)


def ingest_landed_files(spark: SparkSession, landing_dir: str, stations: DataFrame, history: DataFrame) -> tuple[DataFrame, IngestResult]:
    """Ingest a folder of JSON files into the given tables; returns a report per file and the new tables."""
    ensure_utc(spark)
    outputs = [os.path.join(new_run_dir(spark, "ingest_landed_files"), kind) for kind in ("stations", "history", "quarantine", "report")]
    result = ingest_batch(snap.read_landed_files(spark, landing_dir), stations, history, *outputs[:3], report_out=outputs[3])
    return spark.read.parquet(outputs[3]), result


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return snap.snapshot_scan(tables.read_snapshots(spark, data_dir))


def snapshot_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return snap.snapshot_explode(tables.read_snapshots(spark, data_dir))


def _feed(spark: SparkSession, data_dir: str) -> ingest.ParsedFeed:
    ensure_utc(spark)
    return ingest.parse_feed(tables.read_snapshots(spark, data_dir))


def map_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).records.select(
        "snapshot_id",
        "position",
        "station_id",
        "name",
        "latitude",
        "longitude",
        "timestamp",
        "free_bikes",
        "empty_slots",
        "error",
    )


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timestamp text of every record that has the key, and its parsed UTC instant."""
    from dockcast.functions import json_kinds as J
    from dockcast.functions.timestamps import parse_iso_timestamp as parse

    ensure_utc(spark)
    exploded = snap.explode_records(snap.parse_documents(tables.read_snapshots(spark, data_dir)))
    value = J.field(F.col("rec"), "timestamp")
    return (
        exploded.filter(value.isNotNull())
        .select(
            "snapshot_id",
            F.col("position").cast("int").alias("position"),
            J.as_text(value).alias("raw"),
            parse(J.as_string(value)).alias("parsed"),
        )
        .dropDuplicates(["snapshot_id", "position"])
    )


def validate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _feed(spark, data_dir).records
    return recs.filter(F.col("error").isNull()).select("snapshot_id", "position", "station_id", "valid_station")


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _feed(spark, data_dir).records
    return recs.filter(F.col("error").isNull()).select("snapshot_id", "position", "station_id", "valid_observation")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine(_feed(spark, data_dir))


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upserted stations table as a new version and return it."""
    ensure_utc(spark)
    feed = _feed(spark, data_dir)
    out = os.path.join(new_run_dir(spark, "upsert_stations"), "stations")
    ingest.upsert_stations(tables.read_stations(spark, data_dir), feed.accepted()).write.mode("overwrite").parquet(out)
    return spark.read.schema(schemas.STATIONS).parquet(out)


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the new readings (partitioned by date) and return the whole new history."""
    ensure_utc(spark)
    feed = _feed(spark, data_dir)
    history = tables.read_history(spark, data_dir)
    accepted = feed.accepted()
    out = os.path.join(new_run_dir(spark, "append_observations"), "history")
    added = ingest.new_readings(history, accepted, ingest.reading_spans(accepted))
    tables.with_date_partition(added).write.mode("overwrite").partitionBy("date").parquet(out)
    return tables.read_history_paths(spark, [tables.table_path(data_dir, "availability_history"), out])


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed documents, then rebuild and write the training table from the new tables."""
    run_dir = new_run_dir(spark, "nightly_refresh")
    result = ingest_into(spark, data_dir, run_dir)
    history = read_written_history(spark, data_dir, result)
    stations = read_written_stations(spark, result)
    return write_training_table(features.training_dataset(history, stations), os.path.join(run_dir, "training"))
