"""Constraint report for the stored tables: keys, not-null, ranges and the station reference.

Parquet enforces none of these, so they are checked as a job. History is grouped
once by its key (partial aggregation collapses copies map-side); the per-key
counts then feed both the key check and a per-station roll-up, which is what
gets anti-joined against the stations table. The join therefore sees one row
per station instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLINT_MAX = 32767

CONSTRAINTS = [
    "stations_pk",
    "stations_not_null",
    "history_pk",
    "history_not_null",
    "free_bikes_nonnegative",
    "empty_slots_nonnegative",
    "smallint_range",
    "history_fk",
]


def _any_null(df: DataFrame) -> F.Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return cond


def integrity_check(stations: DataFrame, history: DataFrame) -> DataFrame:
    """Eight rows ``(constraint_name, violations)``; 0 when a constraint holds."""
    by_key = history.groupBy("station_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_any_null(history)).alias("nulls"),
        F.count_if(F.col("free_bikes") < 0).alias("neg_free"),
        F.count_if(F.col("empty_slots") < 0).alias("neg_empty"),
        F.count_if((F.col("free_bikes") > SMALLINT_MAX) | (F.col("empty_slots") > SMALLINT_MAX)).alias("range"),
    )
    key_known = F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()
    history_totals = by_key.agg(
        F.coalesce(F.sum(F.when(key_known & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("history_pk"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("history_not_null"),
        F.coalesce(F.sum("neg_free"), F.lit(0)).alias("free_bikes_nonnegative"),
        F.coalesce(F.sum("neg_empty"), F.lit(0)).alias("empty_slots_nonnegative"),
        F.coalesce(F.sum("range"), F.lit(0)).alias("smallint_range"),
    )
    per_station = by_key.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.sum("n").alias("n"))
    orphans = per_station.join(stations.select("station_id"), "station_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("history_fk")
    )
    station_counts = stations.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_any_null(stations)).alias("nulls")
    )
    station_totals = station_counts.agg(
        F.coalesce(
            F.sum(F.when(F.col("station_id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).alias("stations_pk"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("stations_not_null"),
    )
    return _as_rows(station_totals).unionByName(_as_rows(history_totals)).unionByName(_as_rows(orphans))


def _as_rows(totals: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into ``(constraint_name, violations)`` rows."""
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in totals.columns)
    return totals.selectExpr(f"stack({len(totals.columns)}, {pairs}) AS (constraint_name, violations)")
