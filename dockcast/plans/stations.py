"""Jobs about the stations themselves: how well each served its riders, and what changed about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import ingest, outages
from dockcast.operators import station_versions as versions
from dockcast.session import ensure_utc, new_run_dir
from dockcast.sources import tables


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how often and how long it had no bike to rent or no dock to return one.

    Writes the single outages, with the stretches of known time beside them, as a table in
    folders by kind.
    """
    ensure_utc(spark)
    path = f"{new_run_dir(spark, 'service_levels')}/stretches"
    outages.stretches(tables.read_history(spark, data_dir)).write.partitionBy("kind").parquet(path)
    return outages.service_levels(spark.read.schema(outages.STRETCHES).parquet(path))


def station_versions(spark: SparkSession, data_dir: str, known: str | None = None) -> DataFrame:
    """Every name and position that each station has had, up to the landed feed documents.

    ``known`` is the folder of a version table written by an earlier run, which is extended by
    documents fetched later; without it, the stations table gives the first versions.
    """
    ensure_utc(spark)
    if known is None:
        before = versions.first_versions(tables.read_stations(spark, data_dir))
    else:
        before = spark.read.schema(versions.VERSIONS).parquet(known)
    path = f"{new_run_dir(spark, 'station_versions')}/versions"
    accepted = ingest.parse_feed(tables.read_snapshots(spark, data_dir)).accepted()
    versions.extend_versions(before, accepted).write.parquet(path)
    return spark.read.schema(versions.VERSIONS).parquet(path)
