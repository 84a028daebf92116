"""Exploratory profile of the labelled dataset: coverage, seasonality, distributions.

Every function is an aggregation over the labelled (or windowed) rows and returns
the table behind one chart or summary. Per-station measures are computed once by
a keyed aggregate; describe and histogram run on those one-row-per-station
tables, so no step holds more than one value per station in a task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import calendar
from dockcast.schemas import LAG_DELTA_COLUMNS, TRAINING_COLUMNS

HISTOGRAM_BINS = 30
QUARTILES = [0.25, 0.5, 0.75]
STATION_MEASURES = ["station_rows", "station_mean_free_bikes", "station_capacity", "station_active_days"]


def dataset_overview(labelled: DataFrame, windowed: DataFrame) -> DataFrame:
    """Rows, first/last hour and distinct stations/hours, for all rows and for the window.

    Each station's hours become the bits of a bitmap, and the bitmaps of all stations are
    merged. Rows are thus read once, and only a bitmap per station is shuffled.
    """
    hour = F.expr("unix_seconds(hour_timestamp) div 3600")
    by_station = Window.partitionBy("station_id").orderBy("part")

    def overview(df: DataFrame, scope: str) -> DataFrame:
        spans = [F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour")]
        stations = df.groupBy("station_id", F.bitmap_bucket_number(hour).alias("part")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("hour_timestamp").alias("first_hour"),
            F.max("hour_timestamp").alias("last_hour"),
            F.bitmap_construct_agg(F.bitmap_bit_position(hour)).alias("hours"),
        )
        # a station whose hours fill several parts counts in its first
        counted = stations.withColumn("station", (F.row_number().over(by_station) == 1).cast("int"))
        parts = counted.groupBy("part").agg(
            F.sum("rows").alias("rows"), *spans, F.sum("station").alias("stations"), F.bitmap_count(F.bitmap_or_agg("hours")).alias("hours")
        )
        total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
        return parts.agg(F.lit(scope).alias("scope"), total("rows"), *spans, total("stations"), total("hours"))

    return overview(labelled, "all").unionByName(overview(windowed, "window"))


def null_profile(lagged: DataFrame) -> DataFrame:
    """Null and non-null counts per column, plus rows with any null lag or delta."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in TRAINING_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(c))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LAG_DELTA_COLUMNS])
    aggs.append(F.count_if(any_null).alias("any_lag_or_delta"))
    wide = lagged.agg(*aggs)
    names = TRAINING_COLUMNS + ["any_lag_or_delta"]
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT), CAST(_n - {c} AS BIGINT)" for c in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, null_count, non_null_count)")


def observed_days(rows: DataFrame) -> DataFrame:
    return rows.select(F.to_date("hour_timestamp").alias("day")).distinct()


def missing_days(labelled: DataFrame) -> DataFrame:
    """Days between the first and last observed day (inclusive) that have no row."""
    days = observed_days(labelled)
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # One row per calendar day of the observed span: bounded by the span, not the data.
    every_day = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return every_day.join(days, "day", "left_anti")


def daily_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(F.to_date("hour_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def hourly_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("rows"))


def _means() -> list[Column]:
    return [
        F.avg("free_bikes_current").alias("mean_free_bikes_current"),
        F.avg("free_bikes_next_hour").alias("mean_free_bikes_next_hour"),
    ]


def hourly_profile(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("hour_of_day").agg(*_means())


def weekend_profile(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("is_weekend", "hour_of_day").agg(*_means())


def weekday_profile(labelled: DataFrame) -> DataFrame:
    dow = F.col("day_of_week")
    return (
        labelled.groupBy("day_of_week", "hour_of_day")
        .agg(F.avg("free_bikes_current").alias("mean_free_bikes_current"))
        .select(
            "day_of_week",
            "hour_of_day",
            calendar.day_name(dow).alias("day_name"),
            calendar.day_type(dow).alias("day_type"),
            "mean_free_bikes_current",
        )
    )


def station_coverage(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))


def station_summary(labelled: DataFrame) -> DataFrame:
    """Mean current free bikes and capacity (largest free-plus-empty total) per station."""
    return labelled.groupBy("station_id").agg(
        F.avg("free_bikes_current").alias("mean_free_bikes"),
        F.max(F.col("free_bikes_current") + F.col("empty_slots_current")).cast("int").alias("capacity"),
    )


def capacity_changes(hourly: DataFrame) -> DataFrame:
    """Hours where a station's dock total (free bikes plus empty slots) differs from its
    previous observed hour with a known total.

    A changed total is not demand: it marks docks going out of service, coming back or
    being added. The window runs on the hourly state, which holds at most one row per
    station and hour, so a busy station adds hours to its window, not raw readings.
    """
    known = hourly.select(
        "station_id", "hour_timestamp", (F.col("free_bikes") + F.col("empty_slots")).alias("capacity")
    ).filter(F.col("capacity").isNotNull())
    by_station = Window.partitionBy("station_id").orderBy("hour_timestamp")
    return (
        known.withColumns(
            {
                "previous_hour_timestamp": F.lag("hour_timestamp").over(by_station),
                "previous_capacity": F.lag("capacity").over(by_station),
            }
        )
        .filter(F.col("previous_capacity").isNotNull() & (F.col("capacity") != F.col("previous_capacity")))
        .select(
            "station_id",
            "hour_timestamp",
            "previous_hour_timestamp",
            F.col("previous_capacity").cast("int").alias("previous_capacity"),
            F.col("capacity").cast("int").alias("capacity"),
            (F.col("capacity") - F.col("previous_capacity")).cast("int").alias("capacity_change"),
            ((F.unix_timestamp("hour_timestamp") - F.unix_timestamp("previous_hour_timestamp")) / 3600)
            .cast("int")
            .alias("hours_since_previous"),
        )
    )


def station_active_days(windowed: DataFrame) -> DataFrame:
    return windowed.groupBy("station_id").agg(F.count_distinct(F.to_date("hour_timestamp")).alias("active_days"))


def pearson(x: Column, y: Column) -> list[Column]:
    """n and the sample Pearson correlation; null for fewer than two pairs or a constant side."""
    n = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    value = F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))
    return [n.cast("bigint").alias("n"), value.alias("pearson")]


def correlation_matrix(labelled: DataFrame, summary: DataFrame) -> DataFrame:
    row_pair = labelled.agg(
        F.lit("current_vs_next").alias("pair"),
        *pearson(F.col("free_bikes_current").cast("double"), F.col("free_bikes_next_hour").cast("double")),
    )
    station_pair = summary.agg(
        F.lit("capacity_vs_mean_bikes").alias("pair"),
        *pearson(F.col("capacity").cast("double"), F.col("mean_free_bikes")),
    )
    return row_pair.unionByName(station_pair)


def station_measures(labelled: DataFrame, windowed: DataFrame) -> DataFrame:
    """Long table (measure, station_id, value) of the four per-station measures."""
    coverage = station_coverage(labelled).select(
        F.lit("station_rows").alias("measure"), "station_id", F.col("rows").cast("double").alias("value")
    )
    summary = station_summary(labelled)
    means = summary.select(F.lit("station_mean_free_bikes").alias("measure"), "station_id", F.col("mean_free_bikes").alias("value"))
    capacity = summary.select(
        F.lit("station_capacity").alias("measure"), "station_id", F.col("capacity").cast("double").alias("value")
    )
    active = station_active_days(windowed).select(
        F.lit("station_active_days").alias("measure"), "station_id", F.col("active_days").cast("double").alias("value")
    )
    return coverage.unionByName(means).unionByName(capacity).unionByName(active)


def describe(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """count, mean, sample std, min, linearly interpolated quartiles, max (per key)."""
    v = F.col(value).cast("double")
    q = F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES]))
    return (
        values.groupBy(*keys)
        .agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("_q"),
            F.max(v).alias("max"),
        )
        .select(
            *keys,
            "count",
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            "max",
        )
    )


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000, most: int = 100_000
) -> list[float | None]:
    """Linearly interpolated quantiles of a column too large to gather in one task.

    Each wanted rank has a bracket of values around it. While a bracket holds over ``most``
    values, approximate quantiles inside it give a narrower one, and the values on either side
    are counted exactly. Each turn leaves about ``4 / accuracy`` of them. The rest is sorted.
    """
    v = F.col("v")
    values = rows.select(F.col(column).cast("double").alias("v")).where("v is not null")
    n = values.count()
    if not n:
        return [None] * len(probabilities)
    places = [p * (n - 1) for p in probabilities]
    inside = lambda low, high: F.when((F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high), v)
    # by rank: how many values lie before the bracket and in it, and its ends, which it leaves out
    brackets = {f(x): (0, n, None, None) for x in places for f in (math.floor, math.ceil)}
    at = {}
    while wide := {rank: bracket for rank, bracket in brackets.items() if bracket[1] > most}:
        near = lambda share: [max(0.0, share - 2 / accuracy), min(1.0, share + 2 / accuracy)]
        edges = values.agg(
            *[F.percentile_approx(inside(low, high), near((rank - before) / size), accuracy) for rank, (before, size, low, high) in wide.items()]
        ).first()
        counts = values.agg(*[F.count_if(c) for a, b in edges for c in (v < a, v <= a, v < b, v <= b)]).first()
        for i, (rank, (before, size, low, high)) in enumerate(wide.items()):
            (a, b), (below_a, upto_a, below_b, upto_b) = edges[i], counts[4 * i : 4 * i + 4]
            del brackets[rank]
            if below_a <= rank < upto_a or below_b <= rank < upto_b:
                at[rank] = a if rank < upto_a else b
            elif rank < below_a:
                brackets[rank] = (before, below_a - before, low, a)
            elif rank < below_b:
                brackets[rank] = (upto_a, below_b - upto_a, a, b)
            else:
                brackets[rank] = (upto_b, before + size - upto_b, b, high)
    if brackets:
        ranked = [F.sort_array(F.collect_list(inside(low, high)))[rank - before] for rank, (before, _, low, high) in brackets.items()]
        at |= dict(zip(brackets, values.agg(*ranked).first()))
    return [at[math.floor(x)] + (x - math.floor(x)) * (at[math.ceil(x)] - at[math.floor(x)]) for x in places]


def describe_column(rows: DataFrame, column: str) -> DataFrame:
    """One-row describe of a single column (count 0 gives null statistics)."""
    v = F.col(column).cast("double")
    quartiles = [F.lit(q).cast("double").alias(name) for name, q in zip(("q25", "q50", "q75"), exact_quantiles(rows, column, QUARTILES))]
    return rows.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    ).select("count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", *quartiles, "max")


def with_all_measures(statistics: DataFrame) -> DataFrame:
    """A row for each per-station measure; one without any value has count 0 and nulls."""
    names = statistics.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, STATION_MEASURES))).alias("measure"))
    return names.join(statistics, "measure", "left").fillna(0, ["count"])


def approx_quartiles(values: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles (rank error about ``n / accuracy``) per key."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return values.groupBy(*keys).agg(F.count(v).alias("count"), q.alias("_q")).select(
        *keys, "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def histogram(values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per measure over [min, max]; the last bin holds the maximum.

    A constant measure is widened to [v - 0.5, v + 0.5]. Empty bins appear with
    count 0. Input is the long table (measure, value).
    """
    bounds = (
        values.groupBy("measure")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .select(
            "measure",
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    )
    # Every (measure, bin) pair with its edges: bins per measure, a fixed-size table.
    edges = bounds.select(
        "measure", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "measure",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
    )
    # Arithmetic bin, then nudged so that it agrees with the edges as computed above.
    raw_bin = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.col("lo") + (F.col("b0") - 1) * F.col("w")
    upper = F.col("lo") + F.col("b0") * F.col("w")
    nudged = (
        F.when((F.col("value") < lower) & (F.col("b0") > 1), F.col("b0") - 1)
        .when((F.col("value") >= upper) & (F.col("b0") < bins), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    # Equal values are counted first, and the bounds have one row per measure.
    counted = values.where("value is not null").groupBy("measure", "value").count()
    binned = counted.join(F.broadcast(bounds), "measure").withColumn("b0", raw_bin).withColumn("bin", nudged)
    counts = binned.groupBy("measure", "bin").agg(F.sum("count").alias("count"))
    return edges.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def transition_density(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("free_bikes_current", "free_bikes_next_hour").agg(F.count(F.lit(1)).alias("rows"))


def sample_stations(labelled: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """``n`` distinct stations chosen by a seeded hash order: repeatable on any layout."""
    ids = labelled.select("station_id").distinct()
    key = F.xxhash64(F.lit(seed), F.col("station_id"))
    return ids.orderBy(key, "station_id").limit(n)


def station_series(labelled: DataFrame, station_ids: DataFrame) -> DataFrame:
    return labelled.join(station_ids.select("station_id"), "station_id", "left_semi").select(
        "station_id", "hour_timestamp", "free_bikes_current", "free_bikes_next_hour"
    )
