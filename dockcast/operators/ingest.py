"""Feed ingestion: map, validate and quarantine records, upsert stations, append readings.

Semantics:

* A record maps when it has the seven required keys (``id, name, latitude,
  longitude, timestamp, free_bikes, empty_slots``, checked in that order) and a
  timestamp string of the accepted ISO form. The first absent key gives
  ``missing_key:<key>``; a bad timestamp gives ``bad_timestamp``.
* A mapped record is accepted when its station half (non-empty id and name,
  numeric coordinates) and its reading half (non-empty id, parsed timestamp,
  whole counts in 0..32767) are both valid; otherwise ``validation_failed``.
* Arrival order is ``(fetched_at, snapshot_id, position)``. For stations the last
  accepted record wins; for readings the first accepted record wins and keys
  already stored are never changed.

Plan shape: documents are parsed and flattened in a narrow stage; the per-record
rows are de-duplicated on ``(snapshot_id, position)`` with only lean columns. The
station upsert is a keyed ``max_by`` (partial aggregation absorbs a station that
dominates the feed); the reading append is a ``min_by`` on ``(station, time)``
followed by an anti-join against the stored history restricted to the time span
of the incoming readings, which reaches the history scan as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.functions import json_kinds as J
from dockcast.functions.timestamps import parse_iso_timestamp, utc_instant
from dockcast.sources import snapshots as snap
from dockcast.sources.tables import within_spans

REQUIRED_KEYS = ["id", "name", "latitude", "longitude", "timestamp", "free_bikes", "empty_slots"]
SMALLINT_MAX = 32767
ARRIVAL = ["fetched_at", "snapshot_id", "position"]


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def map_records(exploded: DataFrame) -> DataFrame:
    """Typed station and reading fields of each record, and its mapping error (or null)."""
    rec = F.col("rec")
    ts_value = J.field(rec, "timestamp")
    ts_text = J.as_string(ts_value)
    parsed_ts = parse_iso_timestamp(ts_text)
    error = F.lit(None).cast("string")
    for key in reversed(REQUIRED_KEYS):
        error = F.when(~J.has_key(rec, key), F.lit(f"missing_key:{key}")).otherwise(error)
    error = F.when(error.isNull() & parsed_ts.isNull(), F.lit("bad_timestamp")).otherwise(error)
    return exploded.select(
        "snapshot_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        "rec",
        snap.record_text().alias("record"),
        J.as_string(J.field(rec, "id")).alias("station_id"),
        J.as_string(J.field(rec, "name")).alias("name"),
        J.as_double(J.field(rec, "latitude")).alias("latitude"),
        J.as_double(J.field(rec, "longitude")).alias("longitude"),
        parsed_ts.alias("timestamp"),
        J.as_whole_int(J.field(rec, "free_bikes")).alias("free_bikes"),
        J.as_whole_int(J.field(rec, "empty_slots")).alias("empty_slots"),
        error.alias("error"),
    )


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def valid_station(mapped: DataFrame | None = None) -> Column:
    """Station half: non-empty id and name (blank names pass), numeric coordinates."""
    cond = (
        _non_empty(F.col("station_id"))
        & _non_empty(F.col("name"))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    return F.coalesce(cond, F.lit(False))


def _count_ok(c: Column) -> Column:
    return c.isNotNull() & (c >= 0) & (c <= SMALLINT_MAX)


def valid_observation(mapped: DataFrame | None = None) -> Column:
    """Reading half: non-empty id, parsed timestamp, whole counts in 0..32767."""
    cond = (
        _non_empty(F.col("station_id"))
        & F.col("timestamp").isNotNull()
        & _count_ok(F.col("free_bikes"))
        & _count_ok(F.col("empty_slots"))
    )
    return F.coalesce(cond, F.lit(False))


def classify(mapped: DataFrame) -> DataFrame:
    """Add the two validity flags, ``accepted`` and the quarantine error code."""
    accepted = F.col("error").isNull() & F.col("valid_station") & F.col("valid_observation")
    return (
        mapped.withColumn("valid_station", valid_station())
        .withColumn("valid_observation", valid_observation())
        .withColumn("accepted", accepted)
        .withColumn(
            "reject_error",
            F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(
                F.coalesce(F.col("error"), F.lit("validation_failed"))
            ),
        )
    )


@dataclass
class ParsedFeed:
    """The parsed documents and the de-duplicated, classified records of one feed batch."""

    documents: DataFrame
    records: DataFrame

    def accepted(self) -> DataFrame:
        return self.records.filter(F.col("accepted"))

    def unpersist(self) -> None:
        self.records.unpersist()
        self.documents.unpersist()


def parse_feed(snapshots: DataFrame, persist: bool = False) -> ParsedFeed:
    """Parse, flatten, map and classify a batch of snapshots.

    Only lean per-document and per-record rows are kept and de-duplicated; the
    record text is carried only for rejected records, which quarantine needs.
    """
    parsed = snap.parse_documents(snapshots)
    documents = parsed.select(
        "snapshot_id",
        "network_id",
        "fetched_at",
        "source_file",
        "status",
        "n_records",
        F.when(F.col("status") == "bad_document", F.col("payload")).alias("bad_payload"),
    ).dropDuplicates(["snapshot_id"])
    records = (
        classify(map_records(snap.explode_records(parsed)))
        .select(
            "snapshot_id",
            "fetched_at",
            "position",
            "station_id",
            "name",
            "latitude",
            "longitude",
            "timestamp",
            "free_bikes",
            "empty_slots",
            "error",
            "valid_station",
            "valid_observation",
            "accepted",
            "reject_error",
            F.when(~F.col("accepted"), F.col("record")).alias("rejected_record"),
        )
        .dropDuplicates(["snapshot_id", "position"])
    )
    if persist:
        documents = documents.persist(StorageLevel.MEMORY_AND_DISK)
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
    return ParsedFeed(documents, records)


def quarantine(feed: ParsedFeed) -> DataFrame:
    """Rejected documents (position null, raw payload) and rejected records, with error codes."""
    bad_docs = feed.documents.filter(F.col("status") == "bad_document").select(
        "snapshot_id",
        F.lit(None).cast("int").alias("position"),
        F.col("bad_payload").alias("record"),
        F.lit("bad_document").alias("error"),
    )
    bad_records = feed.records.filter(~F.col("accepted")).select(
        "snapshot_id", "position", F.col("rejected_record").alias("record"), F.col("reject_error").alias("error")
    )
    return bad_docs.unionByName(bad_records)


def latest_station_records(accepted: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Name, position and arrival key of each station's last accepted record in arrival order.

    ``applied`` (station_id, arrival) holds the arrival key of the record each
    station was last updated from; records that are not newer are ignored. This
    keeps a late redelivery of an old document from overwriting newer values.
    """
    latest = accepted.groupBy("station_id").agg(
        F.max_by(F.struct("name", "latitude", "longitude"), _arrival()).alias("s"),
        F.max(_arrival()).alias("arrival"),
    )
    latest = latest.select("station_id", "s.name", "s.latitude", "s.longitude", "arrival")
    if applied is not None:
        seen = applied.select("station_id", F.col("arrival").alias("_seen"))
        latest = latest.join(seen, "station_id", "left").filter(
            F.col("_seen").isNull() | (F.col("arrival") > F.col("_seen"))
        ).drop("_seen")
    return latest


def upsert_stations(stations: DataFrame, accepted: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """New stations table: known stations keep their row unless an accepted record updates it."""
    latest = latest_station_records(accepted, applied).drop("arrival")
    kept = stations.join(latest.select("station_id"), "station_id", "left_anti")
    return kept.unionByName(latest).select(*schemas.STATIONS.fieldNames())


def first_readings(accepted: DataFrame) -> DataFrame:
    """Counts and delivery of the first accepted record per ``(station_id, timestamp)``."""
    first = accepted.groupBy("station_id", "timestamp").agg(
        F.min_by(F.struct("free_bikes", "empty_slots", "snapshot_id"), _arrival()).alias("r")
    )
    return first.select("station_id", "timestamp", "r.free_bikes", "r.empty_slots", "r.snapshot_id")


def new_first_records(history: DataFrame, accepted: DataFrame, spans: list[tuple] | None = None) -> DataFrame:
    """First readings whose ``(station_id, timestamp)`` is not stored yet, with their ``snapshot_id``.

    ``spans`` are those of the incoming readings. When given, the stored history is read
    only inside them, which prunes the history scan.
    """
    candidates = first_readings(accepted)
    stored = history.select("station_id", "timestamp")
    if spans is not None:
        stored = stored.filter(within_spans(F.col("timestamp"), spans))
    return candidates.join(stored, ["station_id", "timestamp"], "left_anti")


def new_readings(history: DataFrame, accepted: DataFrame, spans: list[tuple] | None = None) -> DataFrame:
    """The readings to add to the history; first arrival wins."""
    return new_first_records(history, accepted, spans).select(*schemas.HISTORY.fieldNames())


def reading_spans(accepted: DataFrame, most: int = 12) -> list[tuple]:
    """Spans of time, as (first, last) in UTC, that together hold all incoming readings.

    Readings of neighbouring dates share a span. A few late ones thus open only their own
    dates, not all since then. With more than ``most`` spans, those closest together are
    joined, so that the filter made of them stays short. One row per date reaches the driver.
    """
    at = F.unix_micros("timestamp")
    dates = accepted.where("timestamp IS NOT NULL").groupBy(F.to_date("timestamp")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    found = sorted((utc_instant(row.first), utc_instant(row.last)) for row in dates.select("first", "last").collect())
    gaps = [(b[0].date() - a[1].date()).days for a, b in zip(found, found[1:])]
    widest = set(sorted((i for i, days in enumerate(gaps) if days > 1), key=lambda i: -gaps[i])[: most - 1])
    starts = [0, *(i + 1 for i in sorted(widest))]
    return [(found[a][0], found[b - 1][1]) for a, b in zip(starts, [*starts[1:], len(found)])] if found else []


def append_observations(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """The new history: every stored row unchanged plus the new readings."""
    return history.select(*schemas.HISTORY.fieldNames()).unionByName(new_readings(history, accepted))


def summary_counts(feed: ParsedFeed) -> dict[str, int]:
    """Document and record counts of a parsed batch (copies of a delivery count once)."""
    docs = feed.documents.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("status") == "bad_document").alias("bad_documents"),
    ).first()
    recs = feed.records.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(F.col("accepted")).alias("valid_records"),
    ).first()
    return {
        "documents": docs.documents,
        "bad_documents": docs.bad_documents,
        "raw_records": recs.raw_records,
        "valid_records": recs.valid_records,
        "invalid_records": recs.raw_records - recs.valid_records,
    }


def document_report(feed: ParsedFeed, history: DataFrame, spans: list[tuple] | None = None) -> DataFrame:
    """What each document contributed: its status, its records and the readings it adds."""
    records = feed.records.groupBy("snapshot_id").agg(
        F.count("*").alias("raw_records"), F.count_if(F.col("accepted")).alias("valid_records"), F.count_if(~F.col("accepted")).alias("invalid_records")
    )
    added = new_first_records(history, feed.accepted(), spans).groupBy("snapshot_id").agg(F.count("*").alias("observations_inserted"))
    counts = ["raw_records", "valid_records", "invalid_records", "observations_inserted"]
    joined = feed.documents.join(records, "snapshot_id", "left").join(added, "snapshot_id", "left")
    return joined.select(F.regexp_extract("source_file", "[^/]*$", 0).alias("file_name"), "status", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
