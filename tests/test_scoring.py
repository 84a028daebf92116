"""Request resolution, point-in-time features and scoring."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.operators import scoring, scoring_sql
from dockcast.operators.modeling import ModelSpec, fit
from dockcast.plans import scoring as jobs
from tests.conftest import assert_same_rows, duck_query

BASE = datetime(2026, 3, 2, 0, 0)

CASES = [
    (jobs.normalize_hour, "NORMALIZE_HOUR_SQL"),
    (jobs.validate_requests, "VALIDATE_REQUESTS_SQL"),
    (jobs.station_lookup, "STATION_LOOKUP_SQL"),
    (jobs.history_lookup, "HISTORY_LOOKUP_SQL"),
    (jobs.missing_lag_hours, "MISSING_LAG_HOURS_SQL"),
    (jobs.point_in_time_features, "POINT_IN_TIME_FEATURES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_query(sf001, getattr(scoring_sql, sql)))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, getattr(scoring_sql, sql)))


def _requests(spark, rows):
    return spark.createDataFrame(rows, schemas.STATE_REQUESTS)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-01T10:45:00+02:00", datetime(2026, 3, 1, 8)),
        ("2026-03-01 10:45:00", datetime(2026, 3, 1, 10)),
        ("2026-03-01T10:45Z", datetime(2026, 3, 1, 10)),
        ("1772362800", datetime(2026, 3, 1, 11)),
        ("2026-13-01T10:45:00", None),
        ("2026-02-30T10:45:00", None),
        ("", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_normalize_hour(spark, text, expected):
    df = _requests(spark, [(1, BASE, "s1", text, 1.0, 1.0)])
    assert scoring.normalize_hour(df).first().resolved_hour == expected


def _gap_history(spark):
    # One station, one reading per hour 0-11 except hour 5, free bikes 10 + hour.
    rows = [("s1", BASE + timedelta(hours=h, minutes=20), 10 + h, 5) for h in range(12) if h != 5]
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_point_in_time_gap_fixture(spark):
    stations = spark.createDataFrame([("s1", "Station", 48.85, 2.35)], schemas.STATIONS)
    reqs = _requests(
        spark, [(h, BASE, "s1", (BASE + timedelta(hours=h, minutes=30)).isoformat(), 20.0, 5.0) for h in (5, 6, 7, 8, 9)]
    )
    classified, feats = scoring.resolve_state_requests(reqs, stations, _gap_history(spark))
    got = {r.request_id: (r.free_bikes_t_minus_1, r.free_bikes_t_minus_2, r.free_bikes_t_minus_3) for r in feats.collect()}
    assert got == {5: (14.0, 13.0, 12.0), 9: (18.0, 17.0, 16.0)}
    missing = {r.request_id: r.missing_hours for r in classified.filter("status = 'missing_history'").collect()}
    assert missing == {k: [BASE + timedelta(hours=5)] for k in (6, 7, 8)}


def test_statuses_in_order(spark):
    stations = spark.createDataFrame([("s1", "Station", 48.85, 2.35)], schemas.STATIONS)
    history = _gap_history(spark)
    train = spark.createDataFrame(
        [(float(i % 7), 3.0, i % 24, i % 2 == 0, 48.0, 2.0, 1.0, 2.0, 3.0, 0.5, 0.1, float(i % 5)) for i in range(40)],
        "free_bikes_current DOUBLE, empty_slots_current DOUBLE, hour_of_day INT, is_weekend BOOLEAN, latitude DOUBLE, "
        "longitude DOUBLE, free_bikes_t_minus_1 DOUBLE, free_bikes_t_minus_2 DOUBLE, free_bikes_t_minus_3 DOUBLE, "
        "delta_1h DOUBLE, delta_3h DOUBLE, free_bikes_next_hour DOUBLE",
    )
    model = fit(train, ModelSpec("linear_regression", "core_plus_lat_lon_plus_lags"))
    reqs = _requests(
        spark,
        [
            (1, BASE, "s1", "2026-03-02T09:10:00Z", 20.0, 5.0),
            (2, BASE, "s1", "2026-03-02T07:10:00Z", 20.0, 5.0),
            (3, BASE, "S1", "2026-03-02T09:10:00Z", 20.0, 5.0),
            (4, BASE, "s1", "2026-03-02T09:10:00Z", float("nan"), 5.0),
            (5, BASE, "s1", "not a time", 20.0, 5.0),
            (6, BASE, "", "2026-03-02T09:10:00Z", 20.0, 5.0),
        ],
    )
    out = {r.request_id: r for r in scoring.score_station_state(reqs, stations, history, model, "run", "name").collect()}
    assert {k: v.status for k, v in out.items()} == {
        1: "ok",
        2: "missing_history",
        3: "station_not_found",
        4: "invalid_request",
        5: "invalid_request",
        6: "station_not_found",
    }
    assert out[1].prediction is not None and out[1].model_run_id == "run"
    assert out[2].missing_hours == [BASE + timedelta(hours=5)] and out[2].prediction is None
    assert out[4].resolved_hour_timestamp is None


def test_vector_validation(spark):
    cols = schemas.VECTOR_REQUESTS.fieldNames()
    good = [1, BASE, 4.0, 17.0, 7, True, 51.25, -0.5, 6.0, 9.0, 2.0, -2.0, 2.0]
    rows = [
        good,
        [2, BASE, -1.0] + good[3:],
        [3, BASE] + good[2:4] + [24] + good[5:],
        [4, BASE] + good[2:8] + [float("nan")] + good[9:],
        [5, BASE] + good[2:11] + [float("nan"), 3.0],
        [6, BASE] + good[2:6] + [None] + good[7:],
        [7, BASE, 12.5] + good[3:],
    ]
    df = spark.createDataFrame([tuple(r) for r in rows], schemas.VECTOR_REQUESTS)
    got = {r.request_id: r.valid for r in df.select("request_id", scoring.vector_valid().alias("valid")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False, 7: True}
    assert cols[0] == "request_id"


def test_saved_model_round_trip(spark, tmp_path):
    train = spark.createDataFrame(
        [(float(i % 9), float(20 - i % 9), i % 24, i % 3 == 0, float(i % 9 + (i % 24) / 10)) for i in range(200)],
        "free_bikes_current DOUBLE, empty_slots_current DOUBLE, hour_of_day INT, is_weekend BOOLEAN, free_bikes_next_hour DOUBLE",
    )
    model = fit(train, ModelSpec("gradient_boosting", "core", boosting=__import__("dockcast.config", fromlist=["x"]).GBT_PRESETS["baseline"]))
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [r.prediction for r in model.transform(train).orderBy("hour_of_day", "free_bikes_current").collect()]
    b = [r.prediction for r in again.transform(train).orderBy("hour_of_day", "free_bikes_current").collect()]
    assert a == b


def test_history_is_read_on_the_needed_days_only(spark):
    rows = [("s1", datetime(2026, 3, d, h, 59), 1, 1) for d in (1, 2, 3, 4) for h in (0, 22)]
    history = spark.createDataFrame(rows, schemas.HISTORY)
    needed = spark.createDataFrame([(datetime(2026, 3, 2, 0),), (datetime(2026, 3, 4, 22),)], "hour TIMESTAMP")
    kept = scoring.needed_history(needed, history)
    assert sorted(r.timestamp.day for r in kept.collect()) == [2, 2, 4, 4]
    assert scoring.needed_history(needed.limit(0), history).isEmpty()


def test_requests_are_read_once_and_answered_in_one_pass(spark, sf0001, capsys):
    jobs.point_in_time_features(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "state_requests.parquet" not in plan and "regexp" not in plan.lower() and plan.count("availability_history.parquet") == 1


LOOKUP_IN_ANOTHER_ZONE = """
import sys
from dockcast.plans import scoring
from dockcast.session import local_session
found = scoring.history_lookup(local_session(cores=2), sys.argv[1])
print("rows", found.count(), found.selectExpr("sum(xxhash64(request_id, lag, unix_micros(hour), free_bikes) % 1000003)").first()[0])
"""


def test_history_lookup_is_the_same_in_every_time_zone(sf0001):
    def rows_in(zone: str) -> str:
        run = subprocess.run([sys.executable, "-c", LOOKUP_IN_ANOTHER_ZONE, sf0001], env={**os.environ, "TZ": zone}, capture_output=True, text=True, timeout=300)
        return next(line for line in run.stdout.splitlines() if line.startswith("rows"))

    assert rows_in("UTC") == rows_in("Asia/Tokyo")
