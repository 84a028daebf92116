"""Model jobs: fit on chronological splits or expanding folds, score, compare and save.

Every job writes its result table under a new run folder and returns it read
back, so reported metrics and the predictions they come from are fixed once
computed. Fits are memoised per Spark application (see ``FitCache``): jobs that
need the same model on the same rows reuse it.
"""

from __future__ import annotations

import json
import os
import threading
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockcast.config import DEFAULTS, FEATURE_SETS, GBT_GRID, GBT_PRESETS, SERVED_FEATURE_SET, TARGET_COLUMN, BoostingParams
from dockcast.operators import features, metrics, splits
from dockcast.operators.modeling import FitCache, ModelSpec, few_values, predict, run_parallel
from dockcast.session import ensure_utc, new_run_dir, shared_root, work_dir
from dockcast.sources import tables

BEST = GBT_PRESETS["best"]

_CACHES: dict[str, FitCache] = {}
_CACHE_LOCK = threading.Lock()


def fit_cache(spark: SparkSession) -> FitCache:
    """One fit cache per Spark application, saving under the shared work folder."""
    with _CACHE_LOCK:
        key = spark.sparkContext.applicationId
        if key not in _CACHES:
            _CACHES[key] = FitCache(os.path.join(work_dir(spark), "models", "fit-cache"))
        return _CACHES[key]


def data_identity(spark: SparkSession, data_dir: str) -> str:
    """Path and a digest of the input files: a changed, added or removed file changes it."""
    parts = [data_dir.rstrip("/")]
    for name in ("stations", "availability_history"):
        # lists the files; their contents are not read
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables.table_path(data_dir, name)).select("path", "length", "modificationTime")
        digest = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{digest[0]}:{digest[1]}")
    return "|".join(parts)


def gbt(feature_set: str, params: BoostingParams = BEST) -> ModelSpec:
    return ModelSpec("gradient_boosting", feature_set, params)


class ModelingData:
    """The row sets model jobs draw from, each persisted on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.identity = data_identity(spark, data_dir)
        self.cache = fit_cache(spark)
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    @cached_property
    def window(self) -> DataFrame:
        """Labelled rows of the dataset window (with capacity for the capacity feature set)."""
        history, stations = tables.read_history(self.spark, self.data_dir), tables.read_stations(self.spark, self.data_dir)
        return self._keep(features.capacity_feature(features.windowed_labelled(history, stations)))

    @cached_property
    def training(self) -> DataFrame:
        history, stations = tables.read_history(self.spark, self.data_dir), tables.read_stations(self.spark, self.data_dir)
        return self._keep(features.training_dataset(history, stations))

    def rows_for(self, feature_set: str) -> DataFrame:
        """The lag feature set trains on the training table; the others on window rows."""
        return self.training if feature_set == SERVED_FEATURE_SET else self.window

    def rows_name(self, feature_set: str) -> str:
        return "training" if feature_set == SERVED_FEATURE_SET else "window"

    def model(self, rows_name: str, split: str, rows: DataFrame, spec: ModelSpec) -> PipelineModel:
        return self.cache.get(f"{self.identity}|{rows_name}|{split}", rows, spec)

    def split_model(self, feature_set: str, split: str, spec: ModelSpec) -> PipelineModel:
        rows = splits.split_rows(self.rows_for(feature_set), split)
        return self.model(self.rows_name(feature_set), split, rows, spec)

    def folded(self, feature_set: str) -> tuple[DataFrame, list[tuple[int, int, int]]]:
        dev = splits.split_rows(self.rows_for(feature_set), "dev")
        positioned, bounds = splits.time_series_folds(dev)
        positioned = self._keep(positioned)
        positioned.count()  # else each fold that is started beside others works the positions out again
        return positioned, bounds

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()


def _write_result(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    path = os.path.join(new_run_dir(spark, job), "result")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _scored(model: PipelineModel, rows: DataFrame, feature_set: str) -> DataFrame:
    return predict(model, rows, feature_set).withColumn("actual", F.col(TARGET_COLUMN).cast("double"))


def _metrics_row(scored: DataFrame) -> dict:
    r = metrics.regression_metrics(scored, "actual", "prediction").first()
    return {"rows": r.rows, "rmse": r.rmse, "mae": r.mae, "r2": r.r2}


def _val_predictions(spark: SparkSession, data_dir: str, spec: ModelSpec, job: str) -> DataFrame:
    data = ModelingData(spark, data_dir)
    try:
        model = data.split_model(spec.feature_set, "train", spec)
        val = splits.split_rows(data.rows_for(spec.feature_set), "val")
        out = _scored(model, val, spec.feature_set).select("station_id", "hour_timestamp", "actual", "prediction")
        return _write_result(spark, job, out)
    finally:
        data.release()


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept on the core features of the train split; val predictions."""
    return _val_predictions(spark, data_dir, ModelSpec("linear_regression", "core"), "linear_regression")


def random_forest(spark: SparkSession, data_dir: str, trees: int = DEFAULTS.forest_trees, depth: int = DEFAULTS.forest_depth) -> DataFrame:
    """Forest on the core features (all of them tried at each split, seed 42); val predictions."""
    return _val_predictions(spark, data_dir, ModelSpec("random_forest", "core", forest_trees=trees, forest_depth=depth), "random_forest")


GB_COLUMNS = "preset STRING, n_estimators INT, learning_rate DOUBLE, max_depth INT, min_samples_leaf INT, subsample DOUBLE, rows BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE"


def _val_metrics(data: ModelingData, specs: list[ModelSpec]) -> list[dict]:
    val_rows = {fs: splits.split_rows(data.rows_for(fs), "val") for fs in {s.feature_set for s in specs}}
    tasks = [
        (lambda s=s: _metrics_row(_scored(data.split_model(s.feature_set, "train", s), val_rows[s.feature_set], s.feature_set)))
        for s in specs
    ]
    return run_parallel(tasks)


def gradient_boosting(spark: SparkSession, data_dir: str, presets: dict[str, BoostingParams] = GBT_PRESETS) -> DataFrame:
    """Each boosted-tree preset fitted on train and scored on val (core features)."""
    data = ModelingData(spark, data_dir)
    try:
        results = _val_metrics(data, [gbt("core", p) for p in presets.values()])
        rows = []
        for (name, p), m in zip(presets.items(), results):
            rows.append((name, p.n_estimators, p.learning_rate, p.max_depth, p.min_samples_leaf, p.subsample,
                         m["rows"], m["rmse"], m["mae"], m["r2"]))
        return _write_result(spark, "gradient_boosting", spark.createDataFrame(rows, GB_COLUMNS))
    finally:
        data.release()


MC_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def model_comparison(
    spark: SparkSession, data_dir: str, presets: dict[str, BoostingParams] = GBT_PRESETS, trees: int = DEFAULTS.forest_trees
) -> DataFrame:
    """Persistence, least squares, a forest and the boosted presets side by side on val."""
    data = ModelingData(spark, data_dir)
    try:
        specs = {
            "linear_regression": ModelSpec("linear_regression", "core"),
            "random_forest": ModelSpec("random_forest", "core", forest_trees=trees),
            **{f"gradient_boosting_{n}": gbt("core", p) for n, p in presets.items()},
        }
        results = _val_metrics(data, list(specs.values()))
        val = splits.split_rows(data.window, "val")
        persistence = metrics.regression_metrics(val, TARGET_COLUMN, "free_bikes_current").first()
        rows = [("persistence", ["free_bikes_current"], {}, persistence.rows, persistence.rmse, persistence.mae, persistence.r2)]
        for (name, spec), m in zip(specs.items(), results):
            rows.append((name, list(FEATURE_SETS["core"]), spec.params(), m["rows"], m["rmse"], m["mae"], m["r2"]))
        return _write_result(spark, "model_comparison", spark.createDataFrame(rows, MC_SCHEMA))
    finally:
        data.release()


def _cv(data: ModelingData, feature_set: str, specs: list[ModelSpec]) -> tuple[list[list[dict]], int, list]:
    """Per spec, per fold: metrics of a fresh fit on earlier positions scored on the fold."""
    positioned, bounds = data.folded(feature_set)
    name = data.rows_name(feature_set)
    tasks = []
    for spec in specs:
        for i, lo, hi in bounds:
            def task(spec=spec, i=i, lo=lo, hi=hi):
                train = positioned.filter(F.col("position") < lo)
                val = positioned.filter((F.col("position") >= lo) & (F.col("position") < hi))
                model = data.model(name, f"fold{i}:{lo}:{hi}", train, spec)
                return _metrics_row(_scored(model, val, feature_set))
            tasks.append(task)
    # counted rows take one Spark task for each fit, so all fits have room beside each other
    flat = run_parallel(tasks, workers=len(tasks) if few_values(feature_set) else 4)
    k = len(bounds)
    per_spec = [flat[j * k:(j + 1) * k] for j in range(len(specs))]
    return per_spec, bounds[-1][2], bounds


def _mean(values: list) -> float | None:
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if len(vals) == len(values) and vals else None


def cross_validate(spark: SparkSession, data_dir: str, params: BoostingParams = BEST) -> DataFrame:
    """Boosted trees on the served feature set over three expanding time folds.

    The run result (parameters, row counts, per-fold and mean metrics) is written
    as JSON beside the table.
    """
    data = ModelingData(spark, data_dir)
    try:
        spec = gbt(SERVED_FEATURE_SET, params)
        (folds,), n, bounds = _cv(data, SERVED_FEATURE_SET, [spec])
        rows = []
        for (i, lo, hi), m in zip(bounds, folds):
            rows.append((i, lo, hi - lo, m["rmse"], m["mae"], m["r2"]))
        rows.insert(0, (0, None, None, _mean([m["rmse"] for m in folds]), _mean([m["mae"] for m in folds]), _mean([m["r2"] for m in folds])))
        out = spark.createDataFrame(rows, "fold INT, train_rows BIGINT, validate_rows BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE")
        run_dir = new_run_dir(spark, "cross_validate")
        out.write.mode("overwrite").parquet(os.path.join(run_dir, "result"))
        run = {
            "run_id": os.path.basename(run_dir),
            "feature_set": SERVED_FEATURE_SET,
            "params": spec.params(),
            "dev_rows": n,
            "folds": [dict(fold=i, train_rows=lo, validate_rows=hi - lo, **{k: m[k] for k in ("rmse", "mae", "r2")})
                      for (i, lo, hi), m in zip(bounds, folds)],
            "mean": {k: _mean([m[k] for m in folds]) for k in ("rmse", "mae", "r2")},
        }
        spark.createDataFrame([(json.dumps(run),)], "value STRING").coalesce(1).write.text(os.path.join(run_dir, "run"))
        return spark.read.parquet(os.path.join(run_dir, "result"))
    finally:
        data.release()


def grid_search(spark: SparkSession, data_dir: str, grid: Sequence[BoostingParams] = GBT_GRID) -> DataFrame:
    """Explicit boosted-tree configurations cross-validated on the core features, ranked by mean RMSE."""
    data = ModelingData(spark, data_dir)
    try:
        specs = [ModelSpec("gradient_boosting", "core", p) for p in grid]
        per_spec, _, _ = _cv(data, "core", specs)
        scored = []
        for cid, (p, folds) in enumerate(zip(grid, per_spec), start=1):
            scored.append([cid, p, _mean([m["rmse"] for m in folds]), _mean([m["mae"] for m in folds]), _mean([m["r2"] for m in folds])])
        order = sorted(scored, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0.0, r[0]))
        rank = {r[0]: i for i, r in enumerate(order, start=1)}
        rows = [(cid, p.n_estimators, p.learning_rate, p.max_depth, p.min_samples_leaf, p.subsample, rm, ma, r2, rank[cid])
                for cid, p, rm, ma, r2 in scored]
        schema = ("config_id INT, n_estimators INT, learning_rate DOUBLE, max_depth INT, min_samples_leaf INT, "
                  "subsample DOUBLE, mean_rmse DOUBLE, mean_mae DOUBLE, mean_r2 DOUBLE, rank INT")
        return _write_result(spark, "grid_search", spark.createDataFrame(rows, schema))
    finally:
        data.release()


def feature_set_cv(spark: SparkSession, data_dir: str, params: BoostingParams = BEST) -> DataFrame:
    """Boosted trees cross-validated on the capacity, location and lag feature sets."""
    data = ModelingData(spark, data_dir)
    try:
        rows = []
        sets = ["core_plus_capacity", "core_plus_lat_lon", SERVED_FEATURE_SET]
        data.window, data.training  # materialise the shared row sets before the threads start
        results = run_parallel([(lambda fs=fs: _cv(data, fs, [gbt(fs, params)])) for fs in sets], workers=3)
        for fs, ((folds,), n, _) in zip(sets, results):
            rows.append((fs, len(FEATURE_SETS[fs]), n, _mean([m["rmse"] for m in folds]),
                         _mean([m["mae"] for m in folds]), _mean([m["r2"] for m in folds])))
        schema = "feature_set STRING, n_features INT, dev_rows BIGINT, mean_rmse DOUBLE, mean_mae DOUBLE, mean_r2 DOUBLE"
        return _write_result(spark, "feature_set_cv", spark.createDataFrame(rows, schema))
    finally:
        data.release()


def feature_set_comparison(spark: SparkSession, data_dir: str, params: BoostingParams = BEST) -> DataFrame:
    """Boosted trees fitted on train and scored on val for each of the four feature sets, ranked by RMSE."""
    data = ModelingData(spark, data_dir)
    try:
        sets = list(FEATURE_SETS)
        results = _val_metrics(data, [gbt(fs, params) for fs in sets])
        train_counts = {fs: splits.split_rows(data.rows_for(fs), "train").count() for fs in sets}
        ranked = sorted(zip(sets, results), key=lambda r: (r[1]["rmse"] is None, r[1]["rmse"] or 0.0, r[0]))
        rank = {fs: i for i, (fs, _) in enumerate(ranked, start=1)}
        rows = [(fs, train_counts[fs], m["rows"], m["rmse"], m["mae"], m["r2"], rank[fs]) for fs, m in zip(sets, results)]
        schema = "feature_set STRING, train_rows BIGINT, val_rows BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, rank INT"
        return _write_result(spark, "feature_set_comparison", spark.createDataFrame(rows, schema))
    finally:
        data.release()


# ------------------------------------------------------------------ holdout and the served model


@dataclass
class SavedModel:
    """A saved served model and its metadata."""

    path: str
    run_id: str
    run_name: str
    feature_set_name: str
    model_name: str

    def load(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of saved models trained on the tables of ``data_dir``, the same in every application."""
    tag = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex
    return f"{shared_root(spark)}/served-models/{tag}"


METADATA_COLUMNS = "run_id STRING, run_name STRING, feature_set_name STRING, model_name STRING, saved_at DOUBLE, details STRING"


def record_model(spark: SparkSession, store: str, run_id: str, details: dict) -> None:
    """Writes a saved model's metadata. This comes last, so readers never see half a model."""
    row = (run_id, DEFAULTS.holdout_run_name, SERVED_FEATURE_SET, DEFAULTS.served_model_name, time.time(), json.dumps(details))
    spark.createDataFrame([row], METADATA_COLUMNS).coalesce(1).write.json(f"{store}/metadata/run={run_id}")


def saved_models(spark: SparkSession, store: str, kind: str = "metadata") -> DataFrame:
    """The metadata of all saved models, or with ``promotions`` of those promoted, once each time."""
    try:
        return spark.read.schema(METADATA_COLUMNS).json(f"{store}/{kind}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], METADATA_COLUMNS)


def promote(spark: SparkSession, store: str, run_id: str) -> SavedModel:
    """Makes the saved model of ``run_id`` the served one, whatever is saved later.

    The promotion is one new record with the model's whole metadata, and the latest record holds.
    An unknown ``run_id`` is an error and changes nothing.
    """
    row = saved_models(spark, store).where(F.col("run_id") == run_id).first()
    if row is None:
        raise LookupError(f"no saved model {run_id} in {store}")
    promoted = spark.createDataFrame([row], METADATA_COLUMNS).withColumn("saved_at", F.lit(time.time()))
    promoted.coalesce(1).write.json(f"{store}/promotions/{uuid.uuid4().hex}")
    return _saved(store, row)


def _saved(store: str, row) -> SavedModel:
    return SavedModel(f"{store}/{row.run_id}", row.run_id, row.run_name, row.feature_set_name, row.model_name)


def load_saved(spark: SparkSession, store: str, run_id: str | None = None) -> SavedModel | None:
    """The saved model of ``run_id``, or the served one; None if there is no such model.

    The served model is the one promoted last. Until one is promoted, it is the one saved last.
    """
    latest = F.desc("saved_at")
    if run_id is not None:
        row = saved_models(spark, store).where(F.col("run_id") == run_id).first()
    else:
        row = saved_models(spark, store, "promotions").orderBy(latest).first() or saved_models(spark, store).orderBy(latest).first()
    return row and _saved(store, row)


def save_candidate(data: ModelingData, store: str, params: BoostingParams, name: str | None = None) -> str:
    """Fits on the development set, scores the test split once and saves the model; returns its run id.

    The test metrics are those of the saved model, read back. They are kept with its metadata.
    """
    spark, training = data.spark, data.training
    split_sizes = {r.split: r.rows for r in splits.chronological_split(training).collect()}
    spec, run_id = gbt(SERVED_FEATURE_SET, params), uuid.uuid4().hex
    model = data.model("training", "dev", splits.development_set(training), spec)
    model.write().save(f"{store}/{run_id}/model")
    found = _metrics_row(_scored(PipelineModel.load(f"{store}/{run_id}/model"), splits.split_rows(training, "test"), SERVED_FEATURE_SET))
    test_metrics = {k: found[k] for k in ("rmse", "mae", "r2")}
    record_model(spark, store, run_id, {"preset": name, "params": spec.params(), "split_sizes": split_sizes, "test_metrics": test_metrics})
    return run_id


DETAILS = "preset STRING, split_sizes STRUCT<train: BIGINT, val: BIGINT, test: BIGINT>, test_metrics STRUCT<rmse: DOUBLE, mae: DOUBLE, r2: DOUBLE>"


def holdout_evaluation(spark: SparkSession, data_dir: str, params: BoostingParams = BEST) -> DataFrame:
    """Fit boosted trees on the development set, score the test split once, save the model."""
    data = ModelingData(spark, data_dir)
    try:
        store = model_store(spark, data_dir)
        run_id = save_candidate(data, store, params)
    finally:
        data.release()
    saved = saved_models(spark, store).where(F.col("run_id") == run_id).withColumn("of", F.from_json("details", DETAILS))
    sizes = [F.col(f"of.split_sizes.{s}").alias(f"{s}_rows") for s in ("train", "val", "test")]
    dev = (F.col("of.split_sizes.train") + F.col("of.split_sizes.val")).alias("dev_rows")
    return _write_result(spark, "holdout_evaluation", saved.select("run_id", "feature_set_name", "model_name", *sizes[:2], dev, sizes[2], "of.test_metrics.*"))


def served_model(spark: SparkSession, data_dir: str, run_id: str | None = None, train_missing: bool = True) -> SavedModel:
    """The saved model of ``run_id``, or the current one for these tables.

    Where no model is saved yet, one is trained by holdout evaluation, unless
    ``train_missing`` is off. An unknown ``run_id`` is an error.
    """
    store = model_store(spark, data_dir)
    saved = load_saved(spark, store, run_id)
    if saved is None and run_id is None and train_missing:
        holdout_evaluation(spark, data_dir)
        saved = load_saved(spark, store)
    if saved is None:
        raise LookupError(f"no saved model {run_id or ''} in {store}; run holdout_evaluation first")
    return saved


# ------------------------------------------------------------------ residual analysis


RESIDUAL_COLUMNS = [
    "station_id",
    "hour_timestamp",
    "free_bikes_current",
    "free_bikes_next_hour",
    "hour_of_day",
    "is_weekend",
    "latitude",
    "longitude",
    "prediction",
    "residual",
    "abs_residual",
]

_RESIDUALS: dict[tuple, str] = {}


def residual_rows(spark: SparkSession, data_dir: str, params: BoostingParams = BEST) -> DataFrame:
    """Validation residuals of boosted trees fitted on train with the served features (written once per run)."""
    key = (spark.sparkContext.applicationId, data_identity(spark, data_dir), params)
    path = _RESIDUALS.get(key)
    if path is None:
        data = ModelingData(spark, data_dir)
        try:
            spec = gbt(SERVED_FEATURE_SET, params)
            model = data.split_model(SERVED_FEATURE_SET, "train", spec)
            val = splits.split_rows(data.training, "val")
            scored = predict(model, val, SERVED_FEATURE_SET)
            residual = F.col("free_bikes_next_hour").cast("double") - F.col("prediction")
            out = scored.withColumn("residual", residual).withColumn("abs_residual", F.abs(residual)).select(*RESIDUAL_COLUMNS)
            path = os.path.join(new_run_dir(spark, "residuals"), "result")
            out.write.mode("overwrite").parquet(path)
            _RESIDUALS[key] = path
        finally:
            data.release()
    return spark.read.parquet(path)


def residuals(spark: SparkSession, data_dir: str, params: BoostingParams = BEST) -> DataFrame:
    return residual_rows(spark, data_dir, params)


def describe_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockcast.operators.profile import describe_column

    return describe_column(residual_rows(spark, data_dir), "abs_residual")


def outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockcast.operators import diagnostics

    return diagnostics.outlier_threshold(residual_rows(spark, data_dir))


def approx_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockcast.operators import diagnostics

    return diagnostics.outlier_threshold(residual_rows(spark, data_dir), approx_accuracy=10000)


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockcast.operators import diagnostics

    return diagnostics.residual_outliers(residual_rows(spark, data_dir)).select(
        "station_id", "hour_timestamp", "abs_residual", "outlier_count", "outlier_share"
    )


def top_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockcast.operators import diagnostics

    return diagnostics.top_residuals(diagnostics.residual_outliers(residual_rows(spark, data_dir)))
