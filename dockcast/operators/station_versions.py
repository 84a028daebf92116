"""Every name and position that a station has had, with the time each was valid.

The stations table keeps only the latest values. A version table keeps them all, and is
extended by each ingestion with what that has brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSIONS = (
    "station_id STRING, version INT, name STRING, latitude DOUBLE, longitude DOUBLE, valid_from TIMESTAMP, valid_to TIMESTAMP"
)
PLACE = ["name", "latitude", "longitude"]


def first_versions(stations: DataFrame) -> DataFrame:
    """The versions of a stations table whose past is unknown: one each, valid since ever."""
    return stations.selectExpr("station_id", "1 AS version", *PLACE, "CAST(NULL AS TIMESTAMP) AS valid_from", "CAST(NULL AS TIMESTAMP) AS valid_to")


def extend_versions(versions: DataFrame, accepted: DataFrame) -> DataFrame:
    """``versions`` with those that accepted feed records add.

    The records must have been fetched after all that ``versions`` has taken up. Of a station's
    records fetched at the same time the last counts. One that differs from the version before
    it, also by returning to older values, begins a new one.
    """
    arrival = F.struct("snapshot_id", "position")
    seen = accepted.groupBy("station_id", F.col("fetched_at").alias("valid_from")).agg(F.max_by(F.struct(*PLACE), arrival).alias("place"))
    latest = versions.where("valid_to IS NULL").select("station_id", "version", "valid_from", F.struct(*PLACE).alias("place"))
    in_order = Window.partitionBy("station_id").orderBy(F.col("version").isNull(), "valid_from")
    rows = latest.unionByName(seen, allowMissingColumns=True)
    changes = rows.withColumn("before", F.lag("place").over(in_order)).where(~F.col("before").eqNullSafe(F.col("place")))
    number = F.coalesce(F.first("version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1
    current = changes.select(
        "station_id", number.alias("version"), "place.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")
    )
    return versions.where("valid_to IS NOT NULL").unionByName(current)
