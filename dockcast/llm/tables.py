"""Helpers that several text operators share: stored tables, runs of text, ordered buckets."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.session import shared_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` in the folder that all executors share."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, small: bool = False) -> DataFrame:
    """``df`` written to the shared folder and read back, which ends its lineage there.

    A ``small`` table, of a size that doesn't follow the rows, becomes one file. Its size is
    then known well enough for joins to broadcast it.
    """
    path = new_folder(df.sparkSession, job)
    (df.repartition(1) if small else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle is dealt to in this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs_of_text(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes of text each; a longer text ends its range."""
    before = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("int64")
    before = before.cumsum() - before
    first = 0
    while first < len(texts):
        last = max(first + 1, int(before.searchsorted(before[first] + size)))
        yield first, last
        first = last


def ordered_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """Adds ``bucket``, an int that never falls as ``doc_id`` rises; null ids come first.

    The bounds are approximate quantiles of ``doc_id``, so buckets hold about as many rows
    each. Rows with one id share a bucket. Only the bounds reach the driver.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    steps = [i / buckets for i in range(1, buckets)] or [0.5]
    found = docs.agg(F.percentile_approx(F.col("doc_id").cast("double"), steps, 100 * buckets)).first()[0]
    bounds = [float("-inf"), *sorted(set(found or [0.0])), float("inf")]
    bucketed = Bucketizer(splits=bounds, inputCol="order_key", outputCol="bucket").transform(docs.withColumn("order_key", key))
    return bucketed.withColumn("bucket", F.col("bucket").cast("int")).drop("order_key")


def with_following_row(docs: DataFrame, buckets: int) -> DataFrame:
    """Buckets in which every row finds the row after it, by descending ``doc_id``.

    The highest id of each bucket is repeated, marked ``echo``, in the next higher bucket,
    and the highest of all in the lowest bucket, as it follows the last row. Sorted by
    ``bucket, echo, doc_id desc``, each row that is no echo is then followed by its successor.
    """
    docs = ordered_buckets(docs, buckets)
    tops = docs.groupBy("bucket").agg(F.max("doc_id").alias("top_id"))
    # one row per bucket, so neither the window nor the broadcast grows with the rows
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("top_id", F.coalesce(F.lead("bucket").over(Window.orderBy("bucket")), F.first("bucket").over(order)).alias("echo_in"))
    places = F.array(F.struct(F.col("bucket"), F.lit(False).alias("echo")), F.struct(F.col("echo_in").alias("bucket"), F.lit(True).alias("echo")))
    placed = docs.join(F.broadcast(tops), F.col("doc_id").eqNullSafe(F.col("top_id")), "left")
    placed = placed.withColumn("place", F.explode(F.filter(places, lambda p: p["bucket"].isNotNull())))
    return placed.select("place.bucket", "place.echo", "doc_id", "text")
