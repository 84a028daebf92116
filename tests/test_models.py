"""Model fitting: least squares against numpy, trees against persistence, folds, caching."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.config import DEFAULTS, GBT_PRESETS, SERVED_FEATURE_SET, BoostingParams
from dockcast.operators import metrics, splits
from dockcast.operators.modeling import FitCache, ModelSpec, fit, predict
from dockcast.plans import features as feature_jobs
from dockcast.plans import models, promotion
from dockcast.plans import scoring as scoring_jobs
from dockcast.sources import tables

CORE = "free_bikes_current DOUBLE, empty_slots_current DOUBLE, hour_of_day INT, is_weekend BOOLEAN"


@pytest.fixture(scope="module")
def learnable(spark):
    """20 stations x 15 days: a daily wave in free bikes plus small seeded noise."""
    rng = np.random.default_rng(7)
    rows = []
    start = datetime(2026, 3, 1)
    for s in range(20):
        phase = rng.uniform(0, 2 * math.pi)
        for h in range(15 * 24):
            t = start + timedelta(hours=h)
            level = lambda k: 10 + 8 * math.sin(2 * math.pi * ((h + k) % 24) / 24 + phase)
            now = round(level(0) + rng.normal(0, 0.5))
            nxt = round(level(1) + rng.normal(0, 0.5))
            rows.append((f"s{s}", t, float(now), float(20 - now), t.hour, t.weekday() >= 5, float(nxt)))
    df = spark.createDataFrame(rows, f"station_id STRING, hour_timestamp TIMESTAMP, {CORE}, free_bikes_next_hour DOUBLE")
    return df.cache()


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 20, size=(300, 3))
    hour = rng.integers(0, 24, 300)
    weekend = rng.integers(0, 2, 300)
    y = 2.0 + x[:, 0] * 0.7 - x[:, 1] * 0.2 + hour * 0.05 + weekend * 1.5 + rng.normal(0, 0.3, 300)
    rows = [(float(a), float(b), int(h), bool(w), float(t)) for (a, b, _), h, w, t in zip(x, hour, weekend, y)]
    df = spark.createDataFrame(rows, f"{CORE}, free_bikes_next_hour DOUBLE")
    model = fit(df, ModelSpec("linear_regression", "core"))
    got = np.array([r.prediction for r in predict(model, df, "core").collect()])
    design = np.column_stack([np.ones(300), x[:, 0], x[:, 1], hour, weekend])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(got, design @ coef, atol=1e-6)


def test_boosted_trees_beat_persistence(spark, learnable):
    train = learnable.filter(F.col("hour_timestamp") < datetime(2026, 3, 12))
    test = learnable.filter(F.col("hour_timestamp") >= datetime(2026, 3, 12))
    model = fit(train, ModelSpec("gradient_boosting", "core", GBT_PRESETS["baseline"]))
    scored = predict(model, test, "core")
    trees = metrics.regression_metrics(scored, "free_bikes_next_hour", "prediction").first().rmse
    naive = metrics.regression_metrics(test, "free_bikes_next_hour", "free_bikes_current").first().rmse
    assert trees < naive


def test_forest_is_repeatable_and_bounded(spark, learnable):
    train = learnable.filter(F.col("hour_timestamp") < datetime(2026, 3, 4))
    spec = ModelSpec("random_forest", "core", forest_trees=20)
    a = [r.prediction for r in predict(fit(train, spec), train, "core").orderBy("station_id", "hour_timestamp").collect()]
    b = [r.prediction for r in predict(fit(train, spec), train, "core").orderBy("station_id", "hour_timestamp").collect()]
    lo, hi = train.agg(F.min("free_bikes_next_hour"), F.max("free_bikes_next_hour")).first()
    assert a == b and all(lo - 1e-9 <= p <= hi + 1e-9 for p in a)


def test_fit_cache_reuses_models(spark, learnable, tmp_path):
    cache = FitCache(str(tmp_path))
    rows = learnable.filter(F.col("hour_timestamp") < datetime(2026, 3, 3))
    spec = ModelSpec("linear_regression", "core")
    first = cache.get("fixture", rows, spec)
    assert cache.get("fixture", rows, spec) is first
    again = FitCache(str(tmp_path)).get("fixture", rows, spec)
    p1 = [r.prediction for r in predict(first, rows, "core").collect()]
    p2 = [r.prediction for r in predict(again, rows, "core").collect()]
    assert p1 == p2


def test_no_fold_trains_on_later_rows(spark, sf001):
    dev = splits.split_rows(feature_jobs.training_rows(spark, sf001), "dev")
    positioned, bounds = splits.time_series_folds(dev)
    n = dev.count()
    assert bounds[-1][2] == n
    for i, lo, hi in bounds:
        latest_train = positioned.filter(F.col("position") < lo).agg(F.max("hour_timestamp")).first()[0]
        earliest_val = positioned.filter((F.col("position") >= lo) & (F.col("position") < hi)).agg(
            F.min("hour_timestamp")
        ).first()[0]
        assert latest_train <= earliest_val
    got = {r.validate_fold: r.n for r in positioned.groupBy("validate_fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    t = n // 4
    assert got[1] == t and got[2] == t and got[3] == t and got[None] == n - 3 * t


def _residual_rows(spark, values):
    rows = [(f"s{i % 2}", datetime(2026, 3, 11, i), 5, 6, i, False, 48.0, 2.0, 6.0 - v, v, abs(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "station_id STRING, hour_timestamp TIMESTAMP, free_bikes_current INT, free_bikes_next_hour INT, hour_of_day INT, "
        "is_weekend BOOLEAN, latitude DOUBLE, longitude DOUBLE, prediction DOUBLE, residual DOUBLE, abs_residual DOUBLE",
    )


def test_outlier_threshold_fixture(spark):
    from dockcast.operators import diagnostics

    res = _residual_rows(spark, [1.0, 2.0, -3.0, 10.0])
    t = diagnostics.outlier_threshold(res).first()
    assert (t.q1, t.q3, t.iqr, t.threshold) == (1.75, 4.75, 3.0, 9.25)
    out = diagnostics.residual_outliers(res).collect()
    assert [r.abs_residual for r in out] == [10.0] and out[0].outlier_count == 1 and out[0].outlier_share == 0.25
    empty = diagnostics.outlier_threshold(res.limit(0)).first()
    assert empty.threshold is None


def test_top_residuals_rank_and_ties(spark):
    from dockcast.operators import diagnostics

    values = [1.0] * 30 + [50.0, -50.0, 40.0]
    res = _residual_rows(spark, values[:24]) .unionByName(_residual_rows(spark, values[24:]).withColumn("station_id", F.lit("s9")))
    top = diagnostics.top_residuals(diagnostics.residual_outliers(res)).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [r.abs_residual for r in top][:3] == [50.0, 50.0, 40.0]
    assert (top[0].station_id, top[0].hour_timestamp) <= (top[1].station_id, top[1].hour_timestamp)


APPLICATION = """
import sys
from dockcast.plans import models
from dockcast.session import local_session
spark = local_session(cores=2)
store = models.model_store(spark, "/data/of/any/name/")
if sys.argv[1] == "save":
    models.record_model(spark, store, "first", {})
    models.record_model(spark, store, "second", {"note": 1})
elif sys.argv[1] == "promote":
    models.promote(spark, store, "first")
    models.record_model(spark, store, "third", {})
else:
    print("found", models.load_saved(spark, store).run_id, models.load_saved(spark, store, "first").run_id, models.load_saved(spark, store, "fourth"))
"""


def test_saved_models_are_found_by_the_next_application(tmp_path):
    import os
    import subprocess
    import sys

    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir=file://{tmp_path} pyspark-shell"}
    run = lambda step: subprocess.run([sys.executable, "-c", APPLICATION, step], env=env, capture_output=True, text=True, timeout=300)
    assert run("save").returncode == 0
    assert "found second first None" in run("load").stdout
    assert run("promote").returncode == 0
    assert "found first first None" in run("load").stdout


FEW, FEWER = BoostingParams(4, 0.3, 3, 1, 1.0), BoostingParams(1, 0.1, 1, 1, 1.0)


def errors(rows) -> tuple[int, float, float]:
    """Rows, RMSE and MAE of predictions, worked out without Spark."""
    off = rows["prediction"].astype(float) - rows["free_bikes_next_hour"].astype(float)
    return len(off), float(np.sqrt((off**2).mean())), float(off.abs().mean())


def test_holdout_metrics_are_those_of_the_saved_model(spark, sf0001):
    row = models.holdout_evaluation(spark, sf0001, FEW).first()
    saved = models.load_saved(spark, models.model_store(spark, sf0001), row.run_id)
    training = feature_jobs.training_rows(spark, sf0001)
    test = training.where(F.col("hour_timestamp") >= F.lit(DEFAULTS.val_end))
    assert (row.test_rows, row.rmse, row.mae) == pytest.approx(errors(predict(saved.load(), test, saved.feature_set_name).toPandas()))
    assert row.dev_rows == row.train_rows + row.val_rows == training.count() - row.test_rows
    assert saved.feature_set_name == row.feature_set_name == SERVED_FEATURE_SET


def test_the_promoted_candidate_answers_all_requests(spark, sf0001):
    presets = {"few": FEW, "fewer": FEWER}
    found = {r.preset: r for r in promotion.promote_model(spark, sf0001, presets=presets).collect()}
    requests = scoring_jobs.validate_requests(spark, sf0001).where("kind = 'vector' and valid").count()
    assert [(found[p].promoted, found[p].served_requests) for p in presets] == [(True, requests), (False, 0)] and requests
    store, training = promotion.candidate_store(spark, sf0001), feature_jobs.training_rows(spark, sf0001)
    test = training.where(F.col("hour_timestamp") >= F.lit(DEFAULTS.val_end))
    for row in found.values():
        model = models.load_saved(spark, store, row.run_id).load()
        assert (row.test_rows, row.rmse, row.mae) == pytest.approx(errors(predict(model, test, SERVED_FEATURE_SET).toPandas()))

    with pytest.raises(LookupError):
        promotion.promote_model(spark, sf0001, "unknown")
    assert models.load_saved(spark, store).run_id == found["few"].run_id
    again = {r.preset: r.served_requests for r in promotion.promote_model(spark, sf0001, found["fewer"].run_id).collect()}
    assert again == {"few": 0, "fewer": requests} and models.load_saved(spark, store).run_id == found["fewer"].run_id


def test_vector_answers_are_those_of_the_saved_model(spark, sf0001):
    run_id = models.holdout_evaluation(spark, sf0001, FEW).first().run_id
    answers = scoring_jobs.score_vectors(spark, sf0001, run_id)
    valid = scoring_jobs.validate_requests(spark, sf0001).where("kind = 'vector' and valid").select("request_id")
    requests = tables.read_vector_requests(spark, sf0001)
    expected = predict(models.load_saved(spark, models.model_store(spark, sf0001), run_id).load(), requests.join(valid, "request_id"), SERVED_FEATURE_SET)
    ok = answers.where("status = 'ok'").select("request_id", "prediction", "model_run_id")
    assert {tuple(r) for r in ok.collect()} == {(r.request_id, r.prediction, run_id) for r in expected.collect()}
    others = answers.where("status <> 'ok'").collect()
    assert len(others) + ok.count() == requests.count() and all((r.status, *r[2:]) == ("invalid_request", None, None, None, None) for r in others)


def test_residuals_and_comparison_agree_on_the_served_features(spark, sf0001):
    rows = models.residuals(spark, sf0001, FEW).toPandas()
    assert np.allclose(rows.residual, rows.free_bikes_next_hour - rows.prediction) and np.allclose(rows.abs_residual, rows.residual.abs())
    compared = {r.feature_set: r for r in models.feature_set_comparison(spark, sf0001, FEW).collect()}
    served = compared[SERVED_FEATURE_SET]
    assert len(compared) == 4 and (served.val_rows, served.rmse, served.mae) == pytest.approx(errors(rows))
    assert [r.rank for r in sorted(compared.values(), key=lambda r: (r.rmse, r.feature_set))] == [1, 2, 3, 4]


def test_cross_validation_averages_its_folds(spark, sf0001):
    found = {r.fold: r for r in models.cross_validate(spark, sf0001, FEW).collect()}
    folds = [found[i] for i in (1, 2, 3)]
    for column in ("rmse", "mae", "r2"):
        assert found[0][column] == pytest.approx(np.mean([f[column] for f in folds]))
    for earlier, later in zip(folds, folds[1:]):
        assert later.train_rows == earlier.train_rows + earlier.validate_rows
    by_set = {r.feature_set: r for r in models.feature_set_cv(spark, sf0001, FEW).collect()}
    assert len(by_set) == 3 and by_set[SERVED_FEATURE_SET].mean_rmse == pytest.approx(found[0].rmse)
    assert by_set[SERVED_FEATURE_SET].dev_rows == folds[-1].train_rows + folds[-1].validate_rows


def test_grid_search_ranks_by_error(spark, sf0001):
    first, second = models.grid_search(spark, sf0001, [FEWER, FEW]).orderBy("config_id").collect()
    assert (first.n_estimators, second.n_estimators) == (1, 4) and (first.rank, second.rank) == (2, 1) and first.mean_rmse > second.mean_rmse


def test_model_comparison_holds_every_model_and_persistence(spark, sf0001):
    found = {r.model_name: r for r in models.model_comparison(spark, sf0001, {"few": FEW}, trees=3).collect()}
    assert set(found) == {"persistence", "linear_regression", "random_forest", "gradient_boosting_few"}
    least_squares = models.linear_regression(spark, sf0001).withColumnRenamed("actual", "free_bikes_next_hour").toPandas()
    row = found["linear_regression"]
    assert (row.rows, row.rmse, row.mae) == pytest.approx(errors(least_squares))
    boosted = models.gradient_boosting(spark, sf0001, {"few": FEW}).first()
    assert (boosted.preset, boosted.rmse) == ("few", pytest.approx(found["gradient_boosting_few"].rmse))
    assert len({r.rows for r in found.values()}) == 1


def test_candidates_on_counted_rows_are_all_fitted_at_once(monkeypatch):
    started = []
    monkeypatch.setattr(models, "run_parallel", lambda tasks, workers=4: started.append((len(tasks), workers)) or [None] * len(tasks))
    data = SimpleNamespace(folded=lambda feature_set: (None, [(1, 5, 10), (2, 10, 15)]), rows_name=lambda feature_set: "rows")
    for feature_set in ("core", SERVED_FEATURE_SET):
        models._cv(data, feature_set, [ModelSpec("gradient_boosting", feature_set, GBT_PRESETS["best"])] * 5)
    assert started == [(10, 10), (10, 4)]


def test_positions_are_worked_out_before_the_folds_start(monkeypatch):
    counted = []
    positioned = SimpleNamespace(count=lambda: counted.append("all"))
    monkeypatch.setattr(splits, "split_rows", lambda rows, split: rows)
    monkeypatch.setattr(splits, "time_series_folds", lambda rows: (positioned, []))
    data = SimpleNamespace(rows_for=lambda feature_set: None, _keep=lambda rows: rows)
    assert models.ModelingData.folded(data, "core") == (positioned, []) and counted == ["all"]
