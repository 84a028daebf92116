"""Ingestion: hand-built documents, a brute-force Python version of the rules, and replay laws."""

from __future__ import annotations

import json
import os
import re
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.functions.timestamps import ISO_TIMESTAMP_PATTERN
from dockcast.operators import ingest
from dockcast.plans import ingest as jobs
from dockcast.sources import snapshots as snap
from dockcast.sources import tables

BASE_RECORD = {  # an invented station
    "id": "dock-77",
    "name": "Mill Bridge",
    "latitude": 51.25,
    "longitude": -0.5,
    "timestamp": "2026-03-01T08:30:00Z",
    "free_bikes": 5,
    "empty_slots": 16,
}
PY_PATTERN = ISO_TIMESTAMP_PATTERN.replace(r"\A", "^").replace(r"\z", r"\Z")


def _doc(records, snapshot_id=1, fetched=datetime(2026, 3, 1, 9, 0)):
    payload = json.dumps({"network": {"id": "n1", "stations": records}})
    return (snapshot_id, "n1", fetched, f"landing/{snapshot_id}.json", payload)


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def _records(spark, records):
    return ingest.parse_feed(_snapshots(spark, [_doc(records)])).records.orderBy("position").collect()


def test_base_record_maps_and_is_utc(spark):
    (r,) = _records(spark, [BASE_RECORD])
    assert r.station_id == "dock-77" and r.error is None and r.accepted
    assert r.timestamp == datetime(2026, 3, 1, 8, 30)


def test_empty_identity_and_negative_count_are_invalid(spark):
    rows = _records(
        spark,
        [
            dict(BASE_RECORD, id=""),
            dict(BASE_RECORD, name=""),
            dict(BASE_RECORD, free_bikes=-1),
            dict(BASE_RECORD, name="   "),
            dict(BASE_RECORD, latitude=0.0, longitude=0.0),
        ],
    )
    assert [r.valid_station for r in rows] == [False, False, True, True, True]
    assert [r.valid_observation for r in rows] == [False, True, False, True, True]
    assert [r.reject_error for r in rows] == ["validation_failed"] * 3 + [None, None]


def test_absent_null_and_kind_errors(spark):
    no_name = {k: v for k, v in BASE_RECORD.items() if k != "name"}
    rows = _records(
        spark,
        [
            no_name,
            dict(BASE_RECORD, name=None),
            dict(BASE_RECORD, free_bikes=None),
            dict(BASE_RECORD, timestamp=None),
            dict(BASE_RECORD, free_bikes="8"),
            dict(BASE_RECORD, free_bikes=8.5),
            dict(BASE_RECORD, empty_slots=40000),
            dict(BASE_RECORD, latitude="48.85"),
            5,
            None,
        ],
    )
    assert [r.reject_error for r in rows] == [
        "missing_key:name",
        "validation_failed",
        "validation_failed",
        "bad_timestamp",
        "validation_failed",
        "validation_failed",
        "validation_failed",
        "validation_failed",
        "missing_key:id",
        "missing_key:id",
    ]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-01T08:30:00Z", datetime(2026, 3, 1, 8, 30)),
        ("2026-03-01T10:45:00+02:00", datetime(2026, 3, 1, 8, 45)),
        ("2026-03-01 08:30", datetime(2026, 3, 1, 8, 30)),
        ("2026-03-01T08:30:00.123456", datetime(2026, 3, 1, 8, 30, 0, 123456)),
        ("2026-03-01T08:30:00+00:00Z", None),
        ("2026", None),
        ("2026-03-01", None),
        ("08:30:00", None),
        ("20260316T083000", None),
        ("2026-03-01T25:00:00Z", None),
        ("2026-02-30T08:00:00Z", None),
        (" 2026-03-01T08:30:00Z", None),
        ("2026-03-01T08:30:00.1234567Z", None),
    ],
)
def test_timestamp_forms(spark, text, expected):
    (r,) = _records(spark, [dict(BASE_RECORD, timestamp=text)])
    assert r.timestamp == expected
    assert (r.error == "bad_timestamp") == (expected is None)


def test_conflicts_last_station_first_reading(spark):
    a = dict(BASE_RECORD, name="A", free_bikes=8)
    b = dict(BASE_RECORD, name="B", free_bikes=9)
    snaps = _snapshots(spark, [_doc([a, b])])
    feed = ingest.parse_feed(snaps)
    stations = spark.createDataFrame([], schemas.STATIONS)
    history = spark.createDataFrame([], schemas.HISTORY)
    (st,) = ingest.upsert_stations(stations, feed.accepted()).collect()
    (obs,) = ingest.append_observations(history, feed.accepted()).collect()
    assert st.name == "B" and obs.free_bikes == 8
    assert ingest.summary_counts(feed)["valid_records"] == 2


def test_half_valid_record_changes_nothing(spark):
    snaps = _snapshots(spark, [_doc([dict(BASE_RECORD, empty_slots=-1)])])
    feed = ingest.parse_feed(snaps)
    stations = spark.createDataFrame([("dock-77", "Old", 1.0, 2.0)], schemas.STATIONS)
    assert ingest.upsert_stations(stations, feed.accepted()).collect()[0].name == "Old"
    assert ingest.first_readings(feed.accepted()).count() == 0


def test_bad_documents(spark):
    rows = [
        (1, "n", datetime(2026, 3, 1), "f1", ""),
        (2, "n", datetime(2026, 3, 1), "f2", '{"network":{"stations":[1]}'),
        (3, "n", datetime(2026, 3, 1), "f3", "<html>oops</html>"),
        (4, "n", datetime(2026, 3, 1), "f4", '{"network":{"stations":null}}'),
        (5, "n", datetime(2026, 3, 1), "f5", '{"network":{"id":"x"}}'),
        (6, "n", datetime(2026, 3, 1), "f6", '{"network":{"stations":[]},"extra":1}'),
        (6, "n", datetime(2026, 3, 1), "f6", '{"network":{"stations":[]},"extra":1}'),
    ]
    got = {r.snapshot_id: (r.status, r.n_records) for r in snap.snapshot_scan(_snapshots(spark, rows)).collect()}
    assert got == {1: ("bad_document", None), 2: ("bad_document", None), 3: ("bad_document", None),
                   4: ("bad_document", None), 5: ("bad_document", None), 6: ("ok", 0)}


# ---------------------------------------------------------------- brute force over the stored feed


def _py_timestamp(value):
    if not isinstance(value, str) or not re.match(PY_PATTERN, value):
        return None
    try:
        ts = datetime.fromisoformat(value.replace("Z", "+00:00") if value.endswith("Z") else value)
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _py_count(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if v != int(v) or not (-(2**31) <= v < 2**31):
        return None
    return int(v)


def _py_feed(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    path = os.path.join(data_dir, "snapshots.parquet")
    docs = {}
    for sid, fetched, payload in con.execute(
        f"SELECT snapshot_id, timezone('UTC', fetched_at), payload FROM read_parquet('{path}')"
    ).fetchall():
        docs[sid] = (fetched, payload)
    records, bad = [], 0
    for sid, (fetched, payload) in docs.items():
        try:
            d = json.loads(payload)
            stations = d["network"]["stations"]
            assert isinstance(stations, list)
        except Exception:
            bad += 1
            continue
        for pos, r in enumerate(stations):
            err = None
            if not isinstance(r, dict):
                err = "missing_key:id"
            else:
                for k in ["id", "name", "latitude", "longitude", "timestamp", "free_bikes", "empty_slots"]:
                    if k not in r:
                        err = f"missing_key:{k}"
                        break
            ts = _py_timestamp(r.get("timestamp")) if err is None else None
            if err is None and ts is None:
                err = "bad_timestamp"
            ok = False
            if err is None:
                sid_ok = isinstance(r["id"], str) and r["id"] != ""
                num = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
                st_ok = sid_ok and isinstance(r["name"], str) and r["name"] != "" and num(r["latitude"]) and num(r["longitude"])
                fb, es = _py_count(r["free_bikes"]), _py_count(r["empty_slots"])
                ob_ok = sid_ok and fb is not None and es is not None and 0 <= fb <= 32767 and 0 <= es <= 32767
                ok = st_ok and ob_ok
            records.append((sid, fetched, pos, r, err, ts, ok))
    return docs, bad, records


def test_ingest_matches_brute_force(spark, sf001):
    docs, bad, records = _py_feed(sf001)
    run = tempfile.mkdtemp(prefix="ingest-")
    result = jobs.ingest_into(spark, sf001, run)
    accepted = [x for x in records if x[6]]
    assert result.counts["documents"] == len(docs)
    assert result.counts["bad_documents"] == bad
    assert result.counts["raw_records"] == len(records)
    assert result.counts["valid_records"] == len(accepted)

    # Stations: last accepted record in arrival order wins; others keep their stored row.
    con = duckdb.connect()
    stored = {r[0]: r for r in con.execute(f"SELECT * FROM read_parquet('{sf001}/stations.parquet')").fetchall()}
    for sid, fetched, pos, r, _, _, _ in sorted(accepted, key=lambda x: (x[1], x[0], x[2])):
        stored[r["id"]] = (r["id"], r["name"], float(r["latitude"]), float(r["longitude"]))
    written = {r.station_id: tuple(r) for r in jobs.read_written_stations(spark, result).collect()}
    assert written == stored

    # Readings: first accepted record per key, unless the key is already stored.
    existing = {
        (a, b) for a, b in con.execute(
            f"SELECT station_id, timezone('UTC', \"timestamp\") FROM read_parquet('{sf001}/availability_history.parquet')"
        ).fetchall()
    }
    expected = {}
    for sid, fetched, pos, r, _, ts, _ in sorted(accepted, key=lambda x: (x[1], x[0], x[2])):
        key = (r["id"], ts)
        if key not in existing and key not in expected:
            expected[key] = (_py_count(r["free_bikes"]), _py_count(r["empty_slots"]))
    added = spark.read.schema(schemas.HISTORY_PARTITIONED).parquet(result.history_increment_path)
    got = {(r.station_id, r.timestamp): (r.free_bikes, r.empty_slots) for r in added.collect()}
    assert got == expected
    assert result.counts["observations_inserted"] == len(expected)

    # Quarantine: one row per bad document and per rejected record.
    q = spark.read.parquet(result.quarantine_path)
    assert q.count() == bad + len(records) - len(accepted)
    py_errors = sorted((x[4] or "validation_failed") for x in records if not x[6])
    got_errors = sorted(r.error for r in q.filter(F.col("position").isNotNull()).collect())
    assert got_errors == py_errors


def test_replay_inserts_nothing_and_split_runs_agree(spark, sf001):
    snaps = tables.read_snapshots(spark, sf001)
    stations = tables.read_stations(spark, sf001)
    history = tables.read_history(spark, sf001)
    root = tempfile.mkdtemp(prefix="ingest-law-")

    def run(name, s, st, h):
        return jobs.ingest_batch(s, st, h, f"{root}/{name}/stations", f"{root}/{name}/history", f"{root}/{name}/q")

    once = run("once", snaps, stations, history)
    st1 = spark.read.schema(schemas.STATIONS).parquet(once.stations_path)
    h1 = tables.read_history_paths(spark, [f"{sf001}/availability_history.parquet", once.history_increment_path])
    again = run("again", snaps, st1, h1)
    assert again.counts["observations_inserted"] == 0
    st2 = spark.read.schema(schemas.STATIONS).parquet(again.stations_path)
    assert st2.exceptAll(st1).count() == 0 and st1.exceptAll(st2).count() == 0

    cut = snaps.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first = run("part1", snaps.filter(F.col("fetched_at") <= cut), stations, history)
    st_a = spark.read.schema(schemas.STATIONS).parquet(first.stations_path)
    h_a = tables.read_history_paths(spark, [f"{sf001}/availability_history.parquet", first.history_increment_path])
    second = run("part2", snaps.filter(F.col("fetched_at") > cut), st_a, h_a)
    st_b = spark.read.schema(schemas.STATIONS).parquet(second.stations_path)
    h_b = tables.read_history_paths(
        spark,
        [f"{sf001}/availability_history.parquet", first.history_increment_path, second.history_increment_path],
    )
    assert st_b.exceptAll(st1).count() == 0 and st1.exceptAll(st_b).count() == 0
    assert h_b.exceptAll(h1).count() == 0 and h1.exceptAll(h_b).count() == 0


SQL_CASES = [
    (jobs.snapshot_scan, "SNAPSHOT_SCAN_SQL"),
    (jobs.map_station_records, "MAP_STATION_RECORDS_SQL"),
    (jobs.parse_iso_timestamp, "PARSE_ISO_TIMESTAMP_SQL"),
    (jobs.validate_stations, "VALIDATE_STATIONS_SQL"),
    (jobs.validate_observations, "VALIDATE_OBSERVATIONS_SQL"),
    (jobs.upsert_stations, "UPSERT_STATIONS_SQL"),
    (jobs.append_observations, "APPEND_OBSERVATIONS_SQL"),
    (jobs.ingest_snapshots, "INGEST_SNAPSHOTS_SQL"),
    (jobs.nightly_refresh, "NIGHTLY_REFRESH_SQL"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    from dockcast.operators import ingest_sql
    from tests.conftest import assert_same_rows, duck_query

    assert_same_rows(job(spark, sf001), duck_query(sf001, getattr(ingest_sql, sql)))


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    from dockcast.operators import ingest_sql
    from tests.conftest import assert_same_rows, duck_query

    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, getattr(ingest_sql, sql)))


def test_landed_json_files_are_read_and_parsed(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text(json.dumps({"network": {"id": "net-a", "stations": [BASE_RECORD]}}))
    (landing / "b.json").write_text("<html>maintenance</html>")
    docs = snap.read_landed_files(spark, str(landing))
    got = {r.network_id: (r.status, r.n_records) for r in snap.snapshot_scan(docs).collect()}
    assert got == {"net-a": ("ok", 1), "": ("bad_document", None)}


def test_timestamp_parser_agrees_with_python_on_random_texts(spark):
    import random

    rng = random.Random(11)

    def piece():
        date = f"{rng.randint(1990, 2030):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        time = f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}"
        if rng.random() < 0.7:
            time += f":{rng.randint(0, 61):02d}"
            if rng.random() < 0.5:
                time += "." + "".join(str(rng.randint(0, 9)) for _ in range(rng.randint(1, 7)))
        zone = rng.choice(["", "Z", f"+{rng.randint(0, 25):02d}:{rng.randint(0, 60):02d}", "-05:30", "+00:00Z", "+0200"])
        sep = rng.choice(["T", " ", "t", "_"])
        text = f"{date}{sep}{time}{zone}"
        return rng.choice([text, text, text, " " + text, text[:10], text[11:]])

    texts = [piece() for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    from dockcast.functions.timestamps import parse_iso_timestamp

    got = [r.p for r in df.select(parse_iso_timestamp(F.col("t")).alias("p")).collect()]

    def python_parse(text):
        ts = _py_timestamp(text)
        if ts is None:
            return None
        offset = re.search(r"([+-])(\d{2}):(\d{2})$", text)
        if offset and (int(offset.group(2)) > 23 or int(offset.group(3)) > 59):
            return None
        return ts

    assert got == [python_parse(t) for t in texts]


def test_record_text_keeps_json_values_and_kinds(spark):
    # Made-up records with float-looking whole numbers, unicode and odd elements.
    recs = [dict(BASE_RECORD, latitude=0.0, longitude=0.0, name="Gare é東 \U0001F6B2"), "text", 5, None, [1, 2.0]]
    rows = snap.snapshot_explode(_snapshots(spark, [_doc(recs)])).orderBy("position").collect()
    parsed = [json.loads(r.record) for r in rows]
    assert parsed == recs
    assert [type(v) for v in parsed[0].values()] == [type(v) for v in recs[0].values()]
    assert isinstance(parsed[4][1], float)


def test_only_whole_documents_are_usable(spark):
    good = '{"network": {"stations": []}}'
    texts = [good, f" {good}\n", f"{good} xyz", good + good, good + "}", good + "]", f"{good}, {good}", '{"a": 1, "a": 2, "network": {"stations": [1]}}', ""]
    rows = [(i, "n", datetime(2026, 3, 1), "f", text) for i, text in enumerate(texts)]
    found = {r.snapshot_id: r.status for r in snap.snapshot_scan(_snapshots(spark, rows)).collect()}
    assert [i for i, status in sorted(found.items()) if status == "ok"] == [0, 1, 7]


def test_offsets_beyond_18_hours_and_year_zero(spark):
    from dockcast.functions.timestamps import parse_iso_timestamp

    texts = ["2026-03-01T08:30:00+19:00", "2026-03-01 08:30-23:59", "0000-03-01T08:30:00", "2026-03-01T08:30+24:00"]
    found = spark.createDataFrame([(t,) for t in texts], "t STRING").select(parse_iso_timestamp(F.col("t")).alias("p"))
    assert [r.p for r in found.collect()] == [datetime(2026, 2, 28, 13, 30), datetime(2026, 3, 2, 8, 29), None, None]


def test_empty_files_are_found_without_asking_for_each_file(spark, tmp_path, monkeypatch):
    names = ["5_6.json", "a b+c%20é.json", "x=1.json"]
    for name in names:
        (tmp_path / name).touch()
    for i in range(300):
        (tmp_path / f"7_{i} +%.json").write_text("{}")
    calls, client = [], type(spark._jvm._gateway_client)
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, *args, **more: calls.append(1) or send(self, *args, **more))
    found = {row.path.rsplit("/", 1)[1] for row in snap.empty_files(spark, str(tmp_path)).collect()}
    assert found == set(names) and len(calls) < 300
