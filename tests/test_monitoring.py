"""Monitoring jobs: hand-worked rows, and the reference SQL for skew."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from dockcast import schemas
from dockcast.operators import features_sql, ingest, monitoring
from dockcast.operators.modeling import ModelSpec, fit
from dockcast.plans import ingest as ingest_jobs
from dockcast.plans import monitoring as jobs
from tests.conftest import assert_same_rows, duck_query

BASE = datetime(2026, 3, 2)


def test_skew_after_a_gap(spark):
    history = spark.createDataFrame([("s1", BASE + timedelta(hours=h), 10 + h, 5) for h in range(12) if h != 5], schemas.HISTORY)
    stations = spark.createDataFrame([("s1", "S", 48.0, 2.0)], schemas.STATIONS)
    found = monitoring.training_serving_skew(history, stations).orderBy("lag").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 6, 1, 0, 0.0), (2, 6, 1, 1, 0.4), (3, 6, 1, 2, 0.8)]


def test_skew_equals_reference_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(jobs.training_serving_skew(spark, folder), duck_query(folder, features_sql.TRAINING_SERVING_SKEW_SQL))


def record(station: str, minutes: int, free: int = 3) -> dict:
    """A made-up station record."""
    at = (BASE + timedelta(minutes=minutes)).isoformat() + "Z"
    return {"id": station, "name": station, "latitude": 1.0, "longitude": 2.0, "timestamp": at, "free_bikes": free, "empty_slots": 4}


def document(*records: dict) -> str:
    return json.dumps({"network": {"id": "n", "stations": records}})


def test_feed_health_shows_silent_hours(spark):
    rows = [
        (1, "n", BASE + timedelta(minutes=10), "a", document(record("a", 4), record("b", 8), record("c", 0, -1))),
        (1, "n", BASE + timedelta(minutes=10), "a", document(record("a", 4), record("b", 8), record("c", 0, -1))),
        (2, "n", BASE + timedelta(minutes=130), "b", document(record("a", 4))),
        (3, "m", BASE + timedelta(minutes=125), "c", "no document"),
    ]
    history = spark.createDataFrame([("b", BASE + timedelta(minutes=8), 3, 4)], schemas.HISTORY)
    found = monitoring.feed_health(ingest.parse_feed(spark.createDataFrame(rows, schemas.SNAPSHOTS)), history)
    assert sorted((r.network_id, r.hour.hour, *tuple(r)[2:]) for r in found.collect()) == [
        ("m", 2, 1, 1, 0, 0, 0, 0, None),
        ("n", 0, 1, 0, 3, 1, 2, 1, 240.0),
        ("n", 1, 0, 0, 0, 0, 0, 0, None),
        ("n", 2, 1, 0, 1, 0, 1, 0, 7560.0),
    ]


def test_landed_files_give_the_tables_of_the_same_snapshots(spark, tmp_path):
    texts = {"20_7.json": document(record("a", 4), record("b", 4)), "3_9.json": document(record("a", 4, 8)), "5_1.json": "", "6_2.json": "{"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    stations, history = spark.createDataFrame([], schemas.STATIONS), spark.createDataFrame([], schemas.HISTORY)
    report, result = ingest_jobs.ingest_landed_files(spark, str(tmp_path), stations, history)
    found = {r.file_name: tuple(r)[1:] for r in report.collect()}
    assert found == {"20_7.json": ("ok", 2, 2, 0, 1), "3_9.json": ("ok", 1, 1, 0, 1), "5_1.json": ("bad_document", 0, 0, 0, 0), "6_2.json": ("bad_document", 0, 0, 0, 0)}
    added = spark.read.schema(schemas.HISTORY).parquet(result.history_increment_path)
    assert {r.station_id: r.free_bikes for r in added.collect()} == {"a": 8, "b": 3}
    again, _ = ingest_jobs.ingest_landed_files(spark, str(tmp_path), ingest_jobs.read_written_stations(spark, result), added)
    assert again.agg({"observations_inserted": "sum"}).first()[0] == 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [(float(i % 7), 3.0, i % 24, i % 2 == 0, 48.0, 2.0, 1.0, 2.0, 3.0, 0.5, 0.1, float(i % 5)) for i in range(40)]
    columns = [*monitoring.scoring.VECTOR_FEATURES, "free_bikes_next_hour"]
    kinds = ["INT" if c == "hour_of_day" else "BOOLEAN" if c == "is_weekend" else "DOUBLE" for c in columns]
    return fit(spark.createDataFrame(rows, ", ".join(map(" ".join, zip(columns, kinds)))), ModelSpec("linear_regression", "core_plus_lat_lon_plus_lags"))


def test_every_station_gets_a_forecast_or_a_reason(spark, model):
    hours = {"ok": (0, 1, 2, 3, 4), "gap": (0, 2, 3), "old": (0, 1, 2)}
    history = spark.createDataFrame([(s, BASE + timedelta(hours=h, minutes=5), h, 9) for s, hs in hours.items() for h in hs], schemas.HISTORY)
    stations = spark.createDataFrame([(s, s.upper(), 48.0, 2.0) for s in (*hours, "new")], schemas.STATIONS)
    found = {r.station_id: r for r in monitoring.forecast_stations(stations, history, BASE.replace(hour=3, tzinfo=timezone.utc), model, "run").collect()}
    assert {s: r.status for s, r in found.items()} == {"ok": "ok", "gap": "missing_history", "old": "no_current_state", "new": "no_current_state"}
    assert found["gap"].missing_hours == [BASE + timedelta(hours=1)] and found["gap"].prediction is None is found["gap"].model_run_id
    assert found["ok"].prediction is not None and (found["ok"].free_bikes_current, found["ok"].model_run_id, found["ok"].missing_hours) == (3, "run", None)


def test_daily_errors_follow_from_the_comparison(spark):
    history = spark.createDataFrame([("a", datetime(2026, 3, 13, 0, 5), 6, 1)], schemas.HISTORY)
    answers = spark.createDataFrame(
        [(1, "ok", "a", datetime(2026, 3, 12, 23), 4.0), (2, "ok", "a", datetime(2026, 3, 13, 5), 4.0), (3, "missing_history", "a", datetime(2026, 3, 13, 5), None)],
        "request_id LONG, status STRING, station_id STRING, resolved_hour_timestamp TIMESTAMP, prediction DOUBLE",
    )
    requests = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0)], "request_id LONG, free_bikes_current DOUBLE")
    found = monitoring.daily_forecast_errors(monitoring.compared_forecasts(answers, requests, history)).orderBy("day").collect()
    assert [tuple(r) for r in found] == [(date(2026, 3, 12), True, 1, 1, 2.0, 2.0, 2.0, 1.0, 1.0), (date(2026, 3, 13), False, 1, 0, None, None, None, None, None)]
