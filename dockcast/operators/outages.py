"""How long each station had bikes to rent and docks to return them.

A reading holds until the station's next one, but for an hour at most; other time is unknown.
As nothing holds longer than that, a day's readings need only those of the next day's first
hour beside them. Stretches are therefore found per station and day, and only joined per station
where one day runs on into the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000
STRETCHES = "station_id STRING, start TIMESTAMP, end TIMESTAMP, kind STRING"


def _joined(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches of the same ``keys`` as one where the next begins just as the last ends."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    begins = F.coalesce((F.lag("end").over(in_order) != F.col("start")).cast("int"), F.lit(1))
    numbered = stretches.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number")


def stretches(history: DataFrame) -> DataFrame:
    """Unbroken stretches of each station, by kind: ``known`` time, ``no_bikes`` and ``no_docks``.

    Copies of a reading change nothing. Readings without a station or time are left out.
    """
    at = F.unix_micros("timestamp")
    day = F.floor(at / DAY)
    own = F.struct(day.alias("day"), F.lit(True).alias("own"))
    day_before = F.when(at - day * DAY < HOUR, F.struct((day - 1).alias("day"), F.lit(False).alias("own")))
    readings = history.where("station_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "station_id", at.alias("start"), "free_bikes", "empty_slots", F.inline(F.array_compact(F.array(own, day_before)))
    )
    following = F.lead("start").over(Window.partitionBy("station_id", "day").orderBy("start"))
    until = F.least(following, F.col("start") + HOUR)  # least() passes over a null
    kinds = F.array(F.lit("known"), F.when(F.col("free_bikes") == 0, "no_bikes"), F.when(F.col("empty_slots") == 0, "no_docks"))
    held = readings.withColumn("end", until).where("own").select("station_id", "day", "start", "end", F.explode(F.array_compact(kinds)).alias("kind"))
    whole = _joined(_joined(held, ["station_id", "day", "kind"]), ["station_id", "kind"])
    return whole.select("station_id", F.timestamp_micros("start").alias("start"), F.timestamp_micros("end").alias("end"), "kind")


def service_levels(found: DataFrame) -> DataFrame:
    """Per station and kind of outage: the known time, and number, total and longest of the outages."""
    start = F.unix_micros("start")
    length = F.unix_micros("end") - start
    seconds = lambda micros: micros / 1e6

    def level(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(F.col("kind") == kind).alias("outages"),
            F.coalesce(F.sum(F.when(F.col("kind") == kind, length)), F.lit(0)).alias("total"),
            F.max(F.when(F.col("kind") == kind, F.struct(length.alias("length"), (-start).alias("earliest")))).alias("longest"),
        )

    levels = found.groupBy("station_id").agg(
        F.sum(F.when(F.col("kind") == "known", length)).alias("known"), F.array(level("no_bikes"), level("no_docks")).alias("levels")
    )
    return levels.select("station_id", "known", F.inline("levels")).select(
        "station_id", "kind", seconds(F.col("known")).alias("known_seconds"), "outages", seconds(F.col("total")).alias("outage_seconds"),
        seconds(F.col("longest.length")).alias("longest_seconds"), F.timestamp_micros(-F.col("longest.earliest")).alias("longest_start"),
    )
