"""Streams equal their batch forms, including after a stop and restart."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.operators import  scoring
from dockcast.operators.modeling import ModelSpec, fit
from dockcast.plans.ingest import ingest_batch
from dockcast.sources import tables
from dockcast.streaming import score_stream

T0 = datetime(2026, 3, 16, 8, 0)


def _record(sid, name, minutes, free, empty=10):
    return {
        "id": sid,
        "name": name,
        "latitude": 48.0,
        "longitude": 2.0,
        "timestamp": (T0 + timedelta(minutes=minutes)).isoformat() + "Z",
        "free_bikes": free,
        "empty_slots": empty,
        "extra": {"slots": 20},
    }


def _documents():
    docs = [
        (1, [_record("a", "A", 5, 3), _record("b", "B", 5, 4)]),
        (2, [_record("a", "A2", 55, 7), _record("a", "A3", 55, 9)]),  # same key twice: first wins
        (3, [_record("b", "B", 5, 99), _record("c", "C", 61, 1)]),  # repeats a stored key with other counts
        (4, [_record("a", "A", -600, 2)]),  # a reading ten hours late
    ]
    rows = []
    for sid, recs in docs:
        payload = json.dumps({"network": {"id": "n", "stations": recs}})
        rows.append((sid, "n", T0 + timedelta(hours=2, minutes=sid), f"landing/{sid}.json", payload))
    rows.append((5, "n", T0 + timedelta(hours=2, minutes=5), "landing/5.json", "<html>not json</html>"))
    rows.append(rows[1])  # a redelivered copy of document 2
    return rows


def _land(spark, rows, landing, first, last):
    os.makedirs(landing, exist_ok=True)
    for i, row in enumerate(rows[first:last], start=first):
        out = os.path.join(landing, f"_tmp{i}")
        spark.createDataFrame([row], schemas.SNAPSHOTS).coalesce(1).write.mode("overwrite").parquet(out)
        part = [f for f in os.listdir(out) if f.startswith("part-")][0]
        target = os.path.join(landing, f"{i:04d}.parquet")
        os.replace(os.path.join(out, part), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _base(spark, tmp_path):
    stations = os.path.join(tmp_path, "stations.parquet")
    history = os.path.join(tmp_path, "availability_history.parquet")
    spark.createDataFrame([("b", "Old B", 1.0, 1.0)], schemas.STATIONS).write.parquet(stations)
    spark.createDataFrame([("b", T0 + timedelta(minutes=5), 4, 10)], schemas.HISTORY).write.parquet(history)
    return stations, history


def _above_scan(plan: str, table: str) -> list[str]:
    """The operators between a table's scan and the join above it."""
    lines = plan.splitlines()
    at = max(i for i, line in enumerate(lines) if table in line and "FileScan" in line)
    depth, found = re.search(r"[A-Za-z*]", lines[at]).start(), []
    for line in reversed(lines[:at]):
        start = re.search(r"[A-Za-z*]", line).start()
        if start < depth:
            depth = start
            found.append(line)
            if "Join" in line:
                return found
    return found


def test_stream_score_equals_batch(spark, tmp_path):
    tmp = str(tmp_path)
    stations_df = spark.createDataFrame([("s1", "S", 48.0, 2.0)], schemas.STATIONS)
    history_df = spark.createDataFrame(
        [("s1", T0 + timedelta(hours=h, minutes=10), 5 + h, 10) for h in range(6)], schemas.HISTORY
    )
    train = spark.createDataFrame(
        [(float(i % 7), 3.0, i % 24, i % 2 == 0, 48.0, 2.0, 1.0, 2.0, 3.0, 0.5, 0.1, float(i % 5)) for i in range(40)],
        "free_bikes_current DOUBLE, empty_slots_current DOUBLE, hour_of_day INT, is_weekend BOOLEAN, latitude DOUBLE, "
        "longitude DOUBLE, free_bikes_t_minus_1 DOUBLE, free_bikes_t_minus_2 DOUBLE, free_bikes_t_minus_3 DOUBLE, "
        "delta_1h DOUBLE, delta_3h DOUBLE, free_bikes_next_hour DOUBLE",
    )
    model = fit(train, ModelSpec("linear_regression", "core_plus_lat_lon_plus_lags"))
    requests = [
        (i, T0 + timedelta(minutes=i), "s1" if i % 3 else "zz", (T0 + timedelta(hours=3 + i % 4)).isoformat(), 4.0, 6.0)
        for i in range(12)
    ]
    landing, checkpoint, answers = (os.path.join(tmp, p) for p in ("landing", "checkpoint", "answers"))
    os.makedirs(landing)
    for part, chunk in enumerate((requests[:6], requests[6:])):
        out = os.path.join(tmp, f"_chunk{part}")
        spark.createDataFrame(chunk, schemas.STATE_REQUESTS).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.startswith("part-")][0]
        os.replace(os.path.join(out, name), os.path.join(landing, f"{part}.parquet"))
        os.utime(os.path.join(landing, f"{part}.parquet"), (1_000_000 + part, 1_000_000 + part))
        query = score_stream.start_score_stream(
            score_stream.read_request_stream(spark, landing), model, "run", "name",
            lambda: stations_df, lambda: history_df, answers, checkpoint,
        )
        query.awaitTermination()
    streamed = score_stream.read_answers(spark, answers)
    batch = scoring.score_station_state(
        spark.createDataFrame(requests, schemas.STATE_REQUESTS), stations_df, history_df, model, "run", "name"
    )
    assert streamed.count() == len(requests) == streamed.select("request_id").distinct().count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.filter(F.col("status") == "ok").count() > 0


def test_unreadable_state_is_no_missing_state(spark, tmp_path):
    from dockcast.sources import tables

    assert tables.read_if_written(spark, "a INT", str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_text("no table")
    with pytest.raises(Exception, match="(?i)parquet"):
        tables.read_if_written(spark, "a INT", str(tmp_path / "broken.parquet")).count()
