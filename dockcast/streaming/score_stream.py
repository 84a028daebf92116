"""Continuous scoring of station-state requests with Structured Streaming.

The served model is loaded once when the stream starts. Every micro-batch reads
the stations and history as they stand at that moment, answers its requests
exactly as the batch scoring job does, and overwrites its own answer folder
``<answers>/batch=<b>``. A replayed batch replaces its answers, so a restart adds
no duplicate; the checkpoint records which requests were taken.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast import schemas
from dockcast.operators.scoring import STATE_ANSWER_COLUMNS, resolve_requests, score_resolved
from dockcast.sources import tables


def read_request_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed state-request files (Parquet) as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.STATE_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def start_score_stream(
    requests: DataFrame,
    model: PipelineModel,
    run_id: str,
    run_name: str,
    stations: Callable[[], DataFrame],
    history: Callable[[], DataFrame],
    answers_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each micro-batch against freshly read tables; ``stations``/``history`` are readers."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_requests(batch, stations()).persist()  # the lookup reads it more than once
        try:
            answers = score_resolved(resolved, history(), model, run_id, run_name)
            answers.write.mode("overwrite").parquet(os.path.join(answers_dir, f"batch={batch_id}"))
        finally:
            resolved.unpersist()

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


ANSWER_SCHEMA = (
    "request_id BIGINT, status STRING, station_id STRING, resolved_hour_timestamp TIMESTAMP, "
    "missing_hours ARRAY<TIMESTAMP>, prediction DOUBLE, model_run_id STRING, model_run_name STRING, "
    "feature_set_name STRING"
)


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    """All answers written so far (one row per request)."""
    answers = tables.read_if_written(spark, ANSWER_SCHEMA, answers_dir)
    return spark.createDataFrame([], ANSWER_SCHEMA) if answers is None else answers.select(*STATE_ANSWER_COLUMNS)
