"""Feature chain: hand-worked fixtures and oracle comparisons on the sf0.01 tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockcast import schemas
from dockcast.operators import features, features_sql
from dockcast.plans import features as jobs
from tests.conftest import assert_same_rows, duck_query

BASE = datetime(2026, 3, 2, 0, 0)


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def _stations(spark, ids):
    return spark.createDataFrame([(i, f"name {i}", 48.85, 2.35) for i in ids], schemas.STATIONS)


def test_latest_reading_of_the_hour(spark):
    rows = [
        ("s1", datetime(2026, 3, 2, 8, 5), 3, 17),
        ("s1", datetime(2026, 3, 2, 8, 55), 7, 13),
        ("s1", datetime(2026, 3, 2, 8, 59, 59, 900000), 6, 14),
        ("s1", datetime(2026, 3, 2, 9, 0), 9, 11),
    ]
    got = {r.hour_timestamp.hour: (r.free_bikes, r.empty_slots) for r in features.hourly_state(_history(spark, rows)).collect()}
    assert got == {8: (6, 14), 9: (9, 11)}


def test_gap_fixture_training_rows(spark):
    # One station, one reading per hour 0-11 except hour 5, free bikes 10 + hour.
    rows = [("s1", BASE + timedelta(hours=h, minutes=10), 10 + h, 5) for h in range(12) if h != 5]
    out = features.training_dataset(_history(spark, rows), _stations(spark, ["s1"]), BASE, BASE + timedelta(days=1))
    got = [
        (
            r.hour_timestamp.hour,
            r.free_bikes_current,
            r.free_bikes_t_minus_1,
            r.free_bikes_t_minus_2,
            r.free_bikes_t_minus_3,
            r.free_bikes_next_hour,
        )
        for r in out.orderBy("hour_timestamp").collect()
    ]
    assert got == [
        (3, 13, 12, 11, 10, 14),
        (6, 16, 13, 12, 11, 17),
        (7, 17, 16, 13, 12, 18),
        (8, 18, 17, 16, 13, 19),
        (9, 19, 18, 17, 16, 20),
        (10, 20, 19, 18, 17, 21),
    ]


def test_calendar_columns(spark):
    rows = [("s1", datetime(2026, 2, 28, 12), 1, 1), ("s1", datetime(2026, 3, 1, 12), 1, 1), ("s1", datetime(2026, 3, 2, 12), 1, 1)]
    located = features.enrich_location(features.hourly_state(_history(spark, rows)), _stations(spark, ["s1"]))
    got = [(r.day_of_week, r.is_weekend) for r in features.calendar_features(located).orderBy("hour_timestamp").collect()]
    assert got == [(6, True), (0, True), (1, False)]


def test_unknown_station_dropped_and_window_bounds(spark):
    rows = [("s1", datetime(2025, 12, 31, 23, 30), 1, 1), ("s1", datetime(2026, 1, 1, 0, 30), 2, 1), ("zz", datetime(2026, 1, 1, 0, 30), 2, 1)]
    rows += [("s1", datetime(2026, 3, 15, 23, 10), 5, 1), ("s1", datetime(2026, 3, 16, 0, 10), 6, 1)]
    out = features.windowed_labelled(_history(spark, rows), _stations(spark, ["s1"]))
    got = sorted((r.station_id, r.hour_timestamp, r.free_bikes_next_hour) for r in out.collect())
    # The label of the last window hour lies past the window end.
    assert got == [("s1", datetime(2026, 3, 15, 23), 6)]


def test_window_prefilter_matches_unrestricted_plan(spark, sf001):
    history, stations = jobs._inputs(spark, sf001)
    direct = features.continuous_window(features.labelled_dataset(history, stations))
    prefiltered = features.windowed_labelled(history, stations)
    assert direct.exceptAll(prefiltered).count() == 0
    assert prefiltered.exceptAll(direct).count() == 0


FEATURE_CASES = [
    ("table_scan", "TABLE_SCAN_SQL"),
    ("integrity_check", "INTEGRITY_CHECK_SQL"),
    ("hourly_state", "HOURLY_STATE_SQL"),
    ("enrich_location", "ENRICH_LOCATION_SQL"),
    ("calendar_features", "CALENDAR_FEATURES_SQL"),
    ("lead_target", "LEAD_TARGET_SQL"),
    ("labelled_dataset", "LABELLED_DATASET_SQL"),
    ("continuous_window", "CONTINUOUS_WINDOW_SQL"),
    ("lag_features", "LAG_FEATURES_SQL"),
    ("delta_features", "DELTA_FEATURES_SQL"),
    ("capacity_feature", "CAPACITY_FEATURE_SQL"),
    ("training_dataset", "TRAINING_DATASET_SQL"),
    ("feature_matrix", "FEATURE_MATRIX_SQL"),
]


@pytest.mark.parametrize("job,sql", FEATURE_CASES)
def test_feature_jobs_match_reference_sql(spark, sf001, job, sql):
    got = getattr(jobs, job)(spark, sf001)
    expected = duck_query(sf001, getattr(features_sql, sql))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("job,sql", FEATURE_CASES)
def test_feature_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, odd_dir), duck_query(odd_dir, getattr(features_sql, sql)))


def test_training_rows_independent_of_partitioning(spark, sf001):
    history, stations = jobs._inputs(spark, sf001)
    a = features.training_dataset(history, stations)
    b = features.training_dataset(history.repartition(3, F.rand(7)), stations)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
