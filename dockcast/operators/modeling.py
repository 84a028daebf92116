"""Model fitting: boosted trees, random forest and least squares on named feature sets.

Every fitted model is a ``PipelineModel`` that takes the named feature set in its fixed
order (``is_weekend`` enters as 1.0/0.0), so a saved model scores any DataFrame that
carries those columns. Least squares is MLlib's; for trees see ``operators.trees``.

Boosted trees follow the usual squared-loss recipe: start from the mean label and add
shrunken trees.

Only trees, coefficients and counts of equal or few rows reach the driver. Independent
fits (folds, configurations, feature sets) are started from driver threads so that their
Spark jobs overlap. Fits are memoised per run in a ``FitCache`` keyed by the input rows'
identity and the parameters.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.config import DEFAULTS, FEATURE_SETS, TARGET_COLUMN, BoostingParams
from dockcast.operators import trees
from dockcast.operators.features import with_feature_set_columns
from dockcast.sources.tables import read_if_written

FEATURES_VECTOR = "_features"
LABEL = trees.LABEL
COUNTED_FEATURES = {"free_bikes_current", "empty_slots_current", "hour_of_day", "is_weekend", "capacity"}


@dataclass(frozen=True)
class ModelSpec:
    """What to fit: the model kind, its feature set and (for boosted trees) its parameters."""

    kind: str
    feature_set: str
    boosting: BoostingParams | None = None
    forest_trees: int = DEFAULTS.forest_trees
    forest_depth: int = DEFAULTS.forest_depth
    seed: int = DEFAULTS.seed
    max_bins: int = DEFAULTS.max_bins

    def key(self) -> str:
        return json.dumps(
            {
                "kind": self.kind,
                "fs": self.feature_set,
                "b": None if self.boosting is None else self.boosting.__dict__,
                "ft": self.forest_trees,
                "fd": self.forest_depth,
                "seed": self.seed,
                "bins": self.max_bins,
            },
            sort_keys=True,
        )

    def params(self) -> dict[str, str]:
        if self.kind == "gradient_boosting" and self.boosting is not None:
            return self.boosting.as_text_map()
        if self.kind == "random_forest":
            return {
                "n_estimators": str(self.forest_trees),
                "max_depth": str(self.forest_depth),
                "max_features": "all",
                "random_state": str(self.seed),
            }
        return {}


def assembler(feature_set: str) -> VectorAssembler:
    """Ordered feature vector; NaN is kept (trees route it deterministically)."""
    return VectorAssembler(inputCols=list(FEATURE_SETS[feature_set]), outputCol=FEATURES_VECTOR, handleInvalid="keep")


def _training_rows(rows: DataFrame, feature_set: str, label: str = TARGET_COLUMN) -> DataFrame:
    rows = with_feature_set_columns(rows, feature_set)
    return assembler(feature_set).transform(rows.withColumn(LABEL, F.col(label).cast("double"))).select(
        FEATURES_VECTOR, LABEL
    )


def _checkpoint_interval(df: DataFrame) -> int:
    return 10 if df.sparkSession.sparkContext.getCheckpointDir() else -1


def few_values(feature_set: str) -> bool:
    """Whether it holds only bikes, docks and times of day, of which there are few combinations."""
    return set(FEATURE_SETS[feature_set]) <= COUNTED_FEATURES


def _tree_rows(rows: DataFrame, feature_set: str) -> DataFrame:
    """Features and label as doubles, and how many rows have these values (where that is counted, else 1)."""
    columns = FEATURE_SETS[feature_set]
    numbers = with_feature_set_columns(rows, feature_set).select(*(F.col(c).cast("double").alias(c) for c in columns), F.col(TARGET_COLUMN).cast("double").alias(LABEL))
    if few_values(feature_set):
        return numbers.groupBy(*numbers.columns).agg(F.count("*").alias(trees.WEIGHT))
    return numbers.withColumn(trees.WEIGHT, F.lit(1).cast("bigint"))


def fit(rows: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit ``spec`` on ``rows`` (which carry the feature columns and the target)."""
    columns, few = FEATURE_SETS[spec.feature_set], few_values(spec.feature_set)
    binned = spec.kind == "gradient_boosting" or (spec.kind == "random_forest" and few)
    train = (_tree_rows if binned else _training_rows)(rows, spec.feature_set).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            raise ValueError("cannot fit a model on an empty training set")
        if spec.kind == "gradient_boosting":
            fit_boosted = trees.fit_boosted_counts if few or train.count() <= trees.ONE_TASK else trees.fit_boosted
            return PipelineModel(stages=[fit_boosted(train, columns, spec.boosting, spec.max_bins)])
        if binned:
            return PipelineModel(stages=[trees.fit_forest(train, columns, spec.forest_trees, spec.forest_depth, spec.seed, spec.max_bins)])
        if spec.kind == "random_forest":
            est = RandomForestRegressor(
                featuresCol=FEATURES_VECTOR,
                labelCol=LABEL,
                numTrees=spec.forest_trees,
                maxDepth=spec.forest_depth,
                featureSubsetStrategy="all",
                bootstrap=True,
                subsamplingRate=1.0,
                minInstancesPerNode=1,
                maxBins=spec.max_bins,
                maxMemoryInMB=1024,
                cacheNodeIds=True,
                seed=spec.seed,
                checkpointInterval=_checkpoint_interval(train),
            )
        elif spec.kind == "linear_regression":
            est = LinearRegression(
                featuresCol=FEATURES_VECTOR,
                labelCol=LABEL,
                regParam=0.0,
                elasticNetParam=0.0,
                fitIntercept=True,
                standardization=False,
                solver="normal",
            )
        else:
            raise ValueError(f"unknown model kind {spec.kind!r}")
        return PipelineModel(stages=[assembler(spec.feature_set), est.fit(train)])
    finally:
        train.unpersist()


def predict(model: PipelineModel, rows: DataFrame, feature_set: str) -> DataFrame:
    """Rows with a ``prediction`` column; helper columns are dropped."""
    return model.transform(with_feature_set_columns(rows, feature_set)).drop(FEATURES_VECTOR)


class FitCache:
    """Memoises fits within a run: same input rows and same spec give the same model.

    The key combines a caller-supplied identity of the input rows (for example the
    data folder, the row set and the fold) with the spec. Models are saved under
    ``root`` so that a later job of the same run reloads instead of refitting.
    """

    def __init__(self, root: str | None):
        self.root = root
        self._models: dict[str, PipelineModel] = {}
        self._lock = threading.Lock()
        self._key_locks: dict[str, threading.Lock] = {}

    def _digest(self, rows_id: str, spec: ModelSpec) -> str:
        return hashlib.sha1(f"{rows_id}|{spec.key()}".encode()).hexdigest()

    def get(self, rows_id: str, rows: DataFrame, spec: ModelSpec) -> PipelineModel:
        digest = self._digest(rows_id, spec)
        with self._lock:
            lock = self._key_locks.setdefault(digest, threading.Lock())
        with lock:
            if digest in self._models:
                return self._models[digest]
            path = None if self.root is None else f"{self.root}/{digest}"
            if path is not None and read_if_written(rows.sparkSession, "spec STRING", f"{path}/spec") is not None:
                model = PipelineModel.load(f"{path}/model")
            else:
                model = fit(rows, spec)
                if path is not None:
                    model.write().overwrite().save(f"{path}/model")
                    # written last, so it is there only beside a whole model
                    rows.sparkSession.createDataFrame([(spec.key(),)], "spec STRING").coalesce(1).write.parquet(f"{path}/spec")
            self._models[digest] = model
            return model


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent fitting tasks from driver threads so that their Spark jobs overlap."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
