"""Chronological splits, the development set and expanding-window time-series folds.

Splits have no gap: the last training row's label falls in the first validation
hour. Fold positions follow the order ``(hour_timestamp, station_id)`` and are
computed without a global single-partition window: rows are counted per hour
(a table bounded by the hours of the span), a running total over those counts
gives each hour's first position, and a rank within the hour finishes the
position. Folds are then plain range predicates on that position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import DEFAULTS

SPLITS = ["train", "val", "test"]


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def split_column(train_end: datetime = DEFAULTS.train_end, val_end: datetime = DEFAULTS.val_end) -> Column:
    """'train' before ``train_end``, 'val' up to ``val_end``, 'test' after; bounds go to the later split."""
    h = F.col("hour_timestamp")
    return F.when(h < _ts(train_end), F.lit("train")).when(h < _ts(val_end), F.lit("val")).otherwise(F.lit("test"))


def with_split(rows: DataFrame, train_end=DEFAULTS.train_end, val_end=DEFAULTS.val_end) -> DataFrame:
    return rows.withColumn("split", split_column(train_end, val_end))


def split_rows(rows: DataFrame, split: str, train_end=DEFAULTS.train_end, val_end=DEFAULTS.val_end) -> DataFrame:
    h = F.col("hour_timestamp")
    if split == "train":
        return rows.filter(h < _ts(train_end))
    if split == "val":
        return rows.filter((h >= _ts(train_end)) & (h < _ts(val_end)))
    if split == "test":
        return rows.filter(h >= _ts(val_end))
    if split == "dev":
        return rows.filter(h < _ts(val_end))
    raise ValueError(f"unknown split {split!r}")


def chronological_split(rows: DataFrame, train_end=DEFAULTS.train_end, val_end=DEFAULTS.val_end) -> DataFrame:
    """Three rows (split, rows, first_hour, last_hour); empty splits report 0 and nulls."""
    s = split_column(train_end, val_end)
    h = F.col("hour_timestamp")
    aggs = []
    for name in SPLITS:
        aggs += [
            F.count_if(s == name).alias(f"{name}_rows"),
            F.min(F.when(s == name, h)).alias(f"{name}_first"),
            F.max(F.when(s == name, h)).alias(f"{name}_last"),
        ]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{n}', {n}_rows, {n}_first, {n}_last" for n in SPLITS)
    return wide.selectExpr(f"stack(3, {parts}) AS (split, rows, first_hour, last_hour)")


class EmptySplitError(ValueError):
    """Raised when the dataset, the development set or the test set is empty."""


def development_set_and_size(
    rows: DataFrame, train_end=DEFAULTS.train_end, val_end=DEFAULTS.val_end
) -> tuple[DataFrame, int]:
    """Train plus validation rows and their count, taken from the split report.

    Fails when the data, the development set or the test set is empty.
    """
    report = {r.split: r.rows for r in chronological_split(rows, train_end, val_end).collect()}
    total = sum(report.values())
    if total == 0:
        raise EmptySplitError("the dataset is empty")
    if report["train"] + report["val"] == 0:
        raise EmptySplitError("the development set is empty")
    if report["test"] == 0:
        raise EmptySplitError("the test set is empty")
    return split_rows(rows, "dev", train_end, val_end), report["train"] + report["val"]


def development_set(rows: DataFrame, train_end=DEFAULTS.train_end, val_end=DEFAULTS.val_end) -> DataFrame:
    """Train plus validation rows; fails when the data, the development set or the test set is empty."""
    return development_set_and_size(rows, train_end, val_end)[0]


def with_positions(rows: DataFrame) -> DataFrame:
    """0-based position of each row in ``(hour_timestamp, station_id)`` order."""
    per_hour = rows.groupBy("hour_timestamp").agg(F.count(F.lit(1)).alias("hour_rows"))
    # One row per distinct hour: bounded by the time span, not by the number of rows.
    running = Window.orderBy("hour_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.withColumn("hour_offset", F.coalesce(F.sum("hour_rows").over(running), F.lit(0)))
    within = Window.partitionBy("hour_timestamp").orderBy("station_id")
    return (
        rows.join(offsets.select("hour_timestamp", "hour_offset"), "hour_timestamp")
        .withColumn("position", (F.col("hour_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("hour_offset")
    )


def fold_bounds(n: int, k: int = DEFAULTS.folds) -> list[tuple[int, int, int]]:
    """For each fold i: (i, first validation position, end of validation, exclusive)."""
    if n <= k:
        raise EmptySplitError(f"need more rows than folds: {n} rows for {k} folds")
    t = n // (k + 1)
    return [(i, n - (k - i + 1) * t, n - (k - i) * t) for i in range(1, k + 1)]


def time_series_folds(
    rows: DataFrame, k: int = DEFAULTS.folds, n: int | None = None
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Positions and the validating fold of each row (null for train-only rows), with fold bounds.

    ``n`` is the number of rows when the caller already knows it; otherwise it is counted.
    """
    positioned = with_positions(rows)
    bounds = fold_bounds(rows.count() if n is None else n, k)
    fold = F.lit(None).cast("int")
    for i, lo, hi in reversed(bounds):
        fold = F.when((F.col("position") >= lo) & (F.col("position") < hi), F.lit(i)).otherwise(fold)
    return positioned.withColumn("validate_fold", fold), bounds
