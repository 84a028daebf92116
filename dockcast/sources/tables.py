"""Typed readers for the stored tables.

Each table lives as Parquet under a data folder as ``<folder>/<name>.parquet``
(a file or a folder of files). Reads always declare the schema, so a column of an
unexpected type fails loudly instead of being inferred. The history written by
ingestion is partitioned by UTC ``date``; readers drop that helper column.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockcast import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def read_if_written(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame | None:
    """A table that an earlier batch may have written; None only if its path doesn't exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "availability_history")


def within_spans(value: Column, spans: list[tuple]) -> Column:
    """Whether a value lies in one of the (first, last) ``spans``; both ends count."""
    return reduce(Column.__or__, (value.between(F.lit(first), F.lit(last)) for first, last in spans), F.lit(False))


def read_history_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union of history parts: a base table and any appended, date-partitioned folders."""
    reader, columns = spark.read.schema(schemas.HISTORY), schemas.HISTORY.fieldNames()
    return reduce(DataFrame.unionByName, (reader.parquet(path).select(*columns) for path in paths))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def read_state_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_requests")


def read_vector_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_requests")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings with their declared types, one row per stored row."""
    return read_history(spark, data_dir)


def with_date_partition(history: DataFrame) -> DataFrame:
    """Add the UTC ``date`` column the history is partitioned by."""
    return history.withColumn("date", F.to_date("timestamp"))
