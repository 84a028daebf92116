"""Boosted trees and forests on binned features, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.config import BoostingParams
from dockcast.operators import trees
from dockcast.operators.modeling import ModelSpec, fit, predict


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up station hours, some of them equal."""
    draw = np.random.default_rng(3)
    free, slots, hour = draw.integers(0, 12, 3000), draw.integers(0, 5, 3000), draw.integers(0, 24, 3000)
    target = np.where(free > 6, free + slots, 2 * free) + (hour > 12)
    values = [(int(f), int(s), int(h), bool(h % 2), int(t)) for f, s, h, t in zip(free, slots, hour, target)]
    return spark.createDataFrame(values, "free_bikes_current INT, empty_slots_current INT, hour_of_day INT, is_weekend BOOLEAN, free_bikes_next_hour INT").cache()


def test_every_tree_is_shrunk(rows):
    """One split of the best kind, found by trying all of them."""
    known = predict(fit(rows, ModelSpec("gradient_boosting", "core", BoostingParams(1, 0.1, 1, 1, 1.0))), rows, "core").toPandas()
    target, best = known.free_bikes_next_hour.astype(float), None
    for column in ("free_bikes_current", "empty_slots_current", "hour_of_day", "is_weekend"):
        for cut in sorted(known[column].unique())[:-1]:
            sides = target.groupby(known[column] <= cut).transform("mean")
            error = ((target - sides) ** 2).sum()
            if best is None or error < best[0]:
                best = error, sides
    assert np.allclose(known.prediction, target.mean() + 0.1 * (best[1] - target.mean()))


def test_spread_rows_give_the_same_trees_as_counted_ones(spark, rows, monkeypatch):
    monkeypatch.setattr(trees, "CHECKPOINT", 2)
    monkeypatch.setattr(trees, "TAKEN_OFF", 2)
    columns = ["free_bikes_current", "empty_slots_current", "hour_of_day"]
    numbers = rows.select(*(F.col(c).cast("double") for c in columns), F.col("free_bikes_next_hour").cast("double").alias(trees.LABEL))
    counted = numbers.groupBy(*numbers.columns).agg(F.count("*").alias(trees.WEIGHT))
    params = BoostingParams(5, 0.3, 3, 5, 1.0)
    spread, together = trees.fit_boosted(numbers, columns, params, 128), trees.fit_boosted_counts(counted, columns, params, 128)
    a, b = (np.array([r.prediction for r in model.transform(rows).select("prediction").collect()]) for model in (spread, together))
    assert np.allclose(a, b, atol=1e-4) and len(set(a.round(6))) > 8


def test_few_spread_rows_leave_room_for_other_fits(rows, monkeypatch):
    tasks, blocks = [], trees._blocks

    def counted(*arguments):
        tasks.append((spread := blocks(*arguments)).getNumPartitions())
        return spread

    monkeypatch.setattr(trees, "_blocks", counted)
    numbers = rows.select(F.col("free_bikes_current").cast("double").alias("free"), F.col("free_bikes_next_hour").cast("double").alias(trees.LABEL))
    trees.fit_boosted(numbers, ["free"], BoostingParams(1, 0.3, 1, 5, 1.0), 128)
    assert tasks == [1]


def test_a_forest_of_deep_trees_fits_closely(rows):
    known = predict(fit(rows, ModelSpec("random_forest", "core", forest_trees=30, forest_depth=14)), rows, "core").toPandas()
    assert (known.prediction - known.free_bikes_next_hour).abs().mean() < 0.2


def test_joint_sums_are_those_of_each_feature():
    draw, sizes = np.random.default_rng(5), [100, 90, 24, 2, 7]
    bins = np.stack([draw.integers(0, size, 5000) for size in sizes]).astype(np.uint8)
    node, weight, target = draw.integers(0, 6, 5000), draw.integers(0, 3, 5000), draw.normal(size=5000)
    assert len(trees.summed_together(sizes, trees.JOINT)) < len(sizes)
    for kind in (weight, weight > 0):
        found = trees.bin_sums(bins, node, np.array([2, 5]), kind, target, sizes)
        for f, size in enumerate(sizes):
            for slot, of_node in enumerate((node == 2, node == 5)):
                expected = [np.bincount(bins[f][of_node], amount[of_node], 100) for amount in (kind, kind * target)]
                assert np.allclose(found[:, f, slot], expected)


def test_drawn_rows_are_summed_in_one_pass():
    draw, sizes = np.random.default_rng(7), [100, 90, 24, 2, 7]
    bins = np.stack([draw.integers(0, size, 150_000) for size in sizes]).astype(np.uint8)
    drawn, target = draw.random(150_000) < 0.8, draw.normal(size=150_000).astype(np.float32)
    for node, nodes in ((np.zeros(150_000, int), [0]), (draw.integers(0, 6, 150_000), [2, 5])):
        found = trees.drawn_sums(bins, node, np.array(nodes), drawn, target, sizes)
        expected = trees.bin_sums(bins, node, np.array(nodes), drawn, target, sizes)
        assert (found[0] == expected[0]).all() and np.allclose(found[1], expected[1], atol=0.01)


def test_counted_rows_of_equal_bins_are_one_to_a_tree(spark, rows, monkeypatch):
    grown, grow_here = [], trees.grow_here
    monkeypatch.setattr(trees, "grow_here", lambda bins, *rest: grown.append(bins) or grow_here(bins, *rest))
    monkeypatch.setattr(trees, "_in_tasks", lambda known, columns, edges, tasks, train: train(0, *trees._counted(known, columns, edges)))
    columns = ["free_bikes_current", "hour_of_day"]
    numbers = rows.select(*(F.col(c).cast("double") for c in columns), F.col("free_bikes_next_hour").cast("double").alias(trees.LABEL))
    trees.fit_boosted_counts(numbers.groupBy(*numbers.columns).agg(F.count("*").alias(trees.WEIGHT)), columns, BoostingParams(2, 0.3, 3, 5, 0.8), 128)
    assert [bins.shape[1] for bins in grown] == [12 * 24] * 2


def test_only_the_smaller_of_two_siblings_is_summed():
    draw, summed = np.random.default_rng(6), []
    bins = draw.integers(0, 50, (3, 4000)).astype(np.uint8)
    target = np.where(bins[0] > 39, 9.0, 0) + np.where(bins[1] > 29, 3.0, 0) + (bins[2] > 9)

    def sums(tree, nodes):
        node = tree.reach(bins)
        summed.append(np.isin(node, nodes).sum())
        return trees.bin_sums(bins, node, nodes, np.ones(4000, bool), target, [50] * 3)

    tree = trees.grow(sums, 3, 1)
    assert len(tree.value) == 15 and np.allclose(tree.predict(bins), target)
    assert summed[0] == 4000 and max(summed[1:]) <= 2000
