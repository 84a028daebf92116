"""Profile, split and persistence jobs against reference SQL, plus hand-worked fixtures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockcast.operators import metrics, profile, profile_sql, splits
from dockcast.plans import evaluation
from dockcast.plans import profile as jobs
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (jobs.dataset_overview, "DATASET_OVERVIEW_SQL"),
    (jobs.null_profile, "NULL_PROFILE_SQL"),
    (jobs.observed_days, "OBSERVED_DAYS_SQL"),
    (jobs.missing_days, "MISSING_DAYS_SQL"),
    (jobs.daily_counts, "DAILY_COUNTS_SQL"),
    (jobs.hourly_counts, "HOURLY_COUNTS_SQL"),
    (jobs.hourly_profile, "HOURLY_PROFILE_SQL"),
    (jobs.weekend_profile, "WEEKEND_PROFILE_SQL"),
    (jobs.weekday_profile, "WEEKDAY_PROFILE_SQL"),
    (jobs.correlation_matrix, "CORRELATION_MATRIX_SQL"),
    (jobs.station_coverage, "STATION_COVERAGE_SQL"),
    (jobs.station_summary, "STATION_SUMMARY_SQL"),
    (jobs.station_active_days, "STATION_ACTIVE_DAYS_SQL"),
    (jobs.describe_station_measures, "DESCRIBE_STATION_MEASURES_SQL"),
    (jobs.histograms, "HISTOGRAMS_SQL"),
    (jobs.transition_density, "TRANSITION_DENSITY_SQL"),
    (jobs.station_capacity_changes, "STATION_CAPACITY_CHANGES_SQL"),
    (evaluation.chronological_split, "CHRONOLOGICAL_SPLIT_SQL"),
    (evaluation.development_set, "DEVELOPMENT_SET_SQL"),
    (evaluation.time_series_folds, "TIME_SERIES_FOLDS_SQL"),
    (evaluation.regression_metrics, "REGRESSION_METRICS_SQL"),
    (evaluation.persistence_baseline, "PERSISTENCE_BASELINE_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_query(sf001, getattr(profile_sql, sql)))


def test_quartiles_interpolate(spark):
    values = spark.createDataFrame([("m", float(v)) for v in (1, 2, 3, 10)], "measure STRING, value DOUBLE")
    (r,) = profile.describe(values, ["measure"]).collect()
    assert (r.q25, r.q75, r["count"], r["min"], r["max"]) == (1.75, 4.75, 4, 1.0, 10.0)


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label DOUBLE, prediction DOUBLE")
    (r,) = metrics.regression_metrics(df).collect()
    assert r.rows == 3 and abs(r.rmse - (4 / 3) ** 0.5) < 1e-12 and abs(r.mae - 2 / 3) < 1e-12 and abs(r.r2 + 1) < 1e-12
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label DOUBLE, prediction DOUBLE")
    assert metrics.regression_metrics(const).first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "label DOUBLE, prediction DOUBLE")
    assert metrics.regression_metrics(off).first().r2 == 0.0


def test_fold_bounds_fixture():
    assert splits.fold_bounds(10, 3) == [(1, 4, 6), (2, 6, 8), (3, 8, 10)]
    with pytest.raises(splits.EmptySplitError):
        splits.fold_bounds(3, 3)


def test_positions_follow_hour_then_station(spark):
    rows = [("b", datetime(2026, 1, 1, h)) for h in range(3)] + [("a", datetime(2026, 1, 1, h)) for h in range(3)]
    df = spark.createDataFrame(rows, "station_id STRING, hour_timestamp TIMESTAMP")
    got = [(r.station_id, r.hour_timestamp.hour) for r in splits.with_positions(df).orderBy("position").collect()]
    assert got == [("a", 0), ("b", 0), ("a", 1), ("b", 1), ("a", 2), ("b", 2)]


def test_split_bounds_go_to_later_split(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 11),), (datetime(2026, 3, 13),), (datetime(2026, 3, 10, 23),)], "hour_timestamp TIMESTAMP"
    )
    got = sorted(r.split for r in splits.with_split(df).collect())
    assert got == ["test", "train", "val"]


def test_development_set_fails_without_test_rows(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 1),)], "hour_timestamp TIMESTAMP")
    with pytest.raises(splits.EmptySplitError):
        splits.development_set(df)


def test_sample_is_repeatable_and_distinct(spark, sf001):
    a = [r.station_id for r in jobs.sample_stations(spark, sf001).collect()]
    b = [r.station_id for r in jobs.sample_stations(spark, sf001).collect()]
    assert a == b and len(set(a)) == len(a) == 3
    series = jobs.station_series(spark, sf001)
    assert set(r.station_id for r in series.select("station_id").distinct().collect()) == set(a)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    approx = {r.measure: r for r in jobs.approx_station_quantiles(spark, sf001).collect()}
    values = jobs._measures(spark, sf001).groupBy("measure").agg(F.collect_list("value").alias("v")).collect()
    for row in values:
        vs = sorted(row.v)
        n = len(vs)
        for p, q in zip((0.25, 0.5, 0.75), (approx[row.measure].q25, approx[row.measure].q50, approx[row.measure].q75)):
            # With tied values a value spans the ranks below..at it; one of them must be close.
            lo = sum(1 for v in vs if v < q) + 1
            hi = sum(1 for v in vs if v <= q)
            target = p * n
            nearest = min(max(target, lo), hi)
            assert q in vs and abs(nearest - target) <= 0.01 * n + 1


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, getattr(profile_sql, sql)))


def test_capacity_changes_fixture(spark):
    # One station: total 20, 20, (unknown), 22 after a gap, 18; a second station never changes.
    rows = [
        ("s1", datetime(2026, 3, 2, 0, 10), 5, 15),
        ("s1", datetime(2026, 3, 2, 1, 10), 8, 12),
        ("s1", datetime(2026, 3, 2, 2, 10), None, 12),
        ("s1", datetime(2026, 3, 2, 5, 10), 10, 12),
        ("s1", datetime(2026, 3, 2, 6, 10), 10, 8),
        ("s2", datetime(2026, 3, 2, 0, 10), 1, 9),
        ("s2", datetime(2026, 3, 2, 1, 10), 9, 1),
    ]
    from dockcast import schemas
    from dockcast.operators import features

    hourly = features.hourly_state(spark.createDataFrame(rows, schemas.HISTORY))
    got = [
        (r.station_id, r.hour_timestamp.hour, r.previous_hour_timestamp.hour, r.previous_capacity, r.capacity,
         r.capacity_change, r.hours_since_previous)
        for r in profile.capacity_changes(hourly).orderBy("station_id", "hour_timestamp").collect()
    ]
    assert got == [("s1", 5, 1, 20, 22, 2, 4), ("s1", 6, 5, 22, 18, -4, 1)]


def test_exact_quantiles_equal_sorted_ones(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    for n in (1, 2, 5, 30_000):
        values = np.round(rng.normal(size=n), 2)
        rows = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v DOUBLE")
        expected = np.quantile(values, profile.QUARTILES)
        for most in (100_000, 40, 1):
            assert np.allclose(profile.exact_quantiles(rows, "v", profile.QUARTILES, accuracy=200, most=most), expected)
    assert profile.exact_quantiles(rows.limit(0), "v", [0.5]) == [None]


def test_measures_without_values_keep_a_row(spark):
    values = spark.createDataFrame([("station_rows", 2.0)], "measure STRING, value DOUBLE")
    found = {r.measure: (r["count"], r.q50) for r in profile.with_all_measures(profile.describe(values, ["measure"])).collect()}
    assert found == {m: (1, 2.0) if m == "station_rows" else (0, None) for m in profile.STATION_MEASURES}
