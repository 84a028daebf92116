"""Outages and station versions against reference SQL and hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.operators import ingest, outages, stations_sql
from dockcast.operators import station_versions as versions
from dockcast.plans import stations as jobs
from dockcast.sources import tables
from tests.conftest import assert_same_rows, duck_query

CASES = [(jobs.service_levels, "SERVICE_LEVELS_SQL"), (jobs.station_versions, "STATION_VERSIONS_SQL")]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duck_query(data, getattr(stations_sql, sql)))


def test_outages_end_with_known_time_and_run_on_over_midnight(spark):
    at = lambda *time: datetime(2026, 3, 1, *time)
    midnight = datetime(2026, 3, 2)
    rows = [("a", at(8), 0, 5), ("a", at(8), 0, 5), ("a", at(8, 30), 0, 5), ("a", at(10), 0, 5), ("a", at(10, 10), 4, 1)]
    rows += [("b", midnight - timedelta(minutes=20), 3, 0), ("b", midnight, 3, 0), ("b", midnight + timedelta(minutes=59), 3, 0), ("b", midnight + timedelta(minutes=60), 3, 1)]
    found = outages.stretches(spark.createDataFrame(rows, schemas.HISTORY))
    levels = {(r.station_id, r.kind): tuple(r)[2:] for r in outages.service_levels(found).collect()}
    assert levels["a", "no_bikes"] == (9600.0, 2, 6000.0, 5400.0, at(8))
    assert levels["a", "no_docks"] == (9600.0, 0, 0.0, None, None)
    assert levels["b", "no_docks"] == (8400.0, 1, 4800.0, 4800.0, midnight - timedelta(minutes=20))
    assert outages.service_levels(found.limit(0)).count() == 0


def test_versions_extended_in_two_runs_equal_those_of_one(spark, sf0001):
    stations = tables.read_stations(spark, sf0001)
    accepted = ingest.parse_feed(tables.read_snapshots(spark, sf0001)).accepted()
    # names that change with the day, and return, so that stations have many versions
    accepted = accepted.withColumn("name", F.concat("name", (F.dayofmonth("fetched_at") % 3).cast("string"))).cache()
    half = accepted.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    late = F.unix_micros("fetched_at") > half
    start = versions.first_versions(stations)
    at_once = versions.extend_versions(start, accepted)
    in_turn = versions.extend_versions(versions.extend_versions(start, accepted.where(~late)), accepted.where(late))
    assert at_once.exceptAll(in_turn).count() == 0 and in_turn.exceptAll(at_once).count() == 0
    assert at_once.agg(F.max("version")).first()[0] > 2
    latest = at_once.where("valid_to IS NULL").select(*schemas.STATIONS.fieldNames())
    expected = ingest.upsert_stations(stations, accepted)
    assert latest.exceptAll(expected).count() == 0 and expected.exceptAll(latest).count() == 0
