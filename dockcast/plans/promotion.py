"""Promotion: saved candidate models side by side, of which one is chosen to answer requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.config import GBT_PRESETS, BoostingParams
from dockcast.operators import scoring
from dockcast.operators.modeling import run_parallel
from dockcast.plans import models
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import tables

CANDIDATES = {name: GBT_PRESETS[name] for name in ("best", "tuned")}


def candidate_store(spark: SparkSession, data_dir: str) -> str:
    """The job's own models, apart from those that other scoring jobs use."""
    return f"{models.model_store(spark, data_dir)}-candidates"


def save_candidates(spark: SparkSession, data_dir: str, presets: Mapping[str, BoostingParams] = CANDIDATES) -> dict[str, str]:
    """Fits, tests and saves a model for each preset; returns their run ids. Promotes none."""
    data = models.ModelingData(spark, data_dir)
    try:
        data.training  # read once, before the threads start
        store = candidate_store(spark, data_dir)
        save = [lambda name=name, params=params: models.save_candidate(data, store, params, name) for name, params in presets.items()]
        return dict(zip(presets, run_parallel(save)))
    finally:
        data.release()


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``preset, run_id, test_rows, rmse, mae, r2`` of the model saved last for each preset."""
    saved = models.saved_models(spark, candidate_store(spark, data_dir)).withColumn("of", F.from_json("details", models.DETAILS))
    latest = F.row_number().over(Window.partitionBy("of.preset").orderBy(F.desc("saved_at")))
    columns = ["of.preset", "run_id", F.col("of.split_sizes.test").alias("test_rows"), "of.test_metrics.*"]
    return saved.withColumn("place", latest).where("place = 1").select(*columns)


def promote_model(spark: SparkSession, data_dir: str, run_id: str | None = None, presets: Mapping[str, BoostingParams] = CANDIDATES) -> DataFrame:
    """Promotes one candidate and answers all vector requests with it.

    Without a ``run_id``, new candidates are fitted and that of the first preset is promoted.
    Otherwise ``run_id`` names one saved earlier (see ``candidates``); an unknown one is an error,
    and the model promoted before stays. The answers are written to the run's folder.

    Returns ``preset, run_id, promoted, test_rows, rmse, mae, r2, served_requests`` for each
    preset. ``served_requests`` counts the answers that carry the candidate's run id.
    """
    ensure_utc(spark)
    if run_id is None:
        run_id = save_candidates(spark, data_dir, presets)[next(iter(presets))]
    store = candidate_store(spark, data_dir)
    models.promote(spark, store, run_id)
    served = models.load_saved(spark, store)
    answers_dir = f"{new_run_dir(spark, 'promote_model')}/answers"
    answers = scoring.score_vectors(tables.read_vector_requests(spark, data_dir), served.load(), served.run_id, served.run_name)
    answers.write.parquet(answers_dir)
    counts = spark.read.schema(answers.schema).parquet(answers_dir).where("status = 'ok'").groupBy(F.col("model_run_id").alias("run_id")).agg(F.count("*").alias("served_requests"))
    promoted = (F.col("run_id") == served.run_id).alias("promoted")
    return candidates(spark, data_dir).join(counts, "run_id", "left").select(
        "preset", "run_id", promoted, "test_rows", "rmse", "mae", "r2", F.coalesce("served_requests", F.lit(0)).alias("served_requests")
    )
