"""Regression trees on binned features: boosted ones, and forests.

Features are cut into at most ``max_bins`` bins, at quantiles of a bounded sample of the rows; every
row is then trained on. A split compares sums of the target per bin, so all that a tree needs from a
part of the rows is these sums.

* Rows that seldom repeat stay spread over the cluster, one byte per feature. Each level of a
  boosted tree is one pass over them, which brings only the sums to the driver.
* Rows of few possible values are counted first. Their number hardly grows with the input, and a
  whole model, or each tree of a forest, is trained on the counts in one task. Samples are drawn
  from each count, which is the same as drawing single rows. Small tables are trained on in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.config import BoostingParams
from dockcast.session import work_dir

LABEL, WEIGHT = "_label", "_weight"
EDGE_SAMPLE = 50_000  # rows, about, whose quantiles are the bin edges
CHUNK = 1 << 16  # rows summed at a time, few enough to stay in the processor's cache
JOINT = 1 << 13  # combinations of bins of the features that are summed together
SMALL = 64  # nodes of a tree whose splits are applied one after another, each to all rows
NODES = 4096  # nodes whose sums are held at a time
ONE_TASK = 500_000  # rows that one task may train on although they were not counted
BLOCK = 1 << 17  # rows kept together as one element of the spread rows
SHARE = 400_000  # rows of a task at least, so that fits of fewer rows leave room for others beside them
TAKEN_OFF = 5  # trees after which what is still missing is kept anew; until then each pass takes them off
CHECKPOINT = 40  # trees after which the residuals are written, so that their history stays short
LEAF = 255  # the cut of a leaf: no bin lies above it

TREE_COLUMNS = "feature ARRAY<BIGINT>, cut ARRAY<BIGINT>, child ARRAY<BIGINT>, value ARRAY<DOUBLE>"


class Tree:
    """Nodes as arrays: rows with ``bin <= cut`` go to ``child``, others to the node after it."""

    def __init__(self, feature: Sequence[int] = (0,), cut: Sequence[int] = (LEAF,), child: Sequence[int] = (0,), value: Sequence[float] = (0.0,)):
        self.feature, self.cut, self.child = (np.asarray(a, np.int64) for a in (feature, cut, child))
        self.value = np.asarray(value, np.float64)

    def lists(self) -> list[list]:
        return [self.feature.tolist(), self.cut.tolist(), self.child.tolist(), self.value.tolist()]

    def step(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The next node of each row; rows in leaves stay."""
        return self.child[node] + (bins[self.feature[node], np.arange(len(node))] > self.cut[node])

    def reach(self, bins: np.ndarray, node: np.ndarray | None = None) -> np.ndarray:
        """The leaf of each row, which starts at ``node`` or the root."""
        if len(self.value) > SMALL:
            node = np.zeros(bins.shape[1], np.int64) if node is None else node.astype(np.int64, copy=False)
            while (self.child[node] != node).any():
                node = self.step(bins, node)
            return node
        node = np.zeros(bins.shape[1], np.uint8) if node is None else node.copy()
        for split in np.flatnonzero(self.cut != LEAF).tolist():  # parents come before their children
            onward = (bins[self.feature[split]] > int(self.cut[split])) + np.uint8(self.child[split] - split)
            node += (node == split) * onward
        return node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value[self.reach(bins)]

    def split(self, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray, values: np.ndarray) -> None:
        """Gives each of ``nodes`` two children with the given values."""
        first = len(self.value) + 2 * np.arange(len(nodes))
        self.feature[nodes], self.cut[nodes], self.child[nodes] = feature, cut, first
        added = np.arange(len(self.value), len(self.value) + 2 * len(nodes))
        self.feature = np.append(self.feature, np.zeros_like(added))
        self.cut = np.append(self.cut, np.full_like(added, LEAF))
        self.child = np.append(self.child, added)
        self.value = np.append(self.value, values.ravel())


def to_bins(columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """A row of bytes per feature: how many edges lie below each value. Missing values come last."""
    return np.stack([np.searchsorted(e, c, side="left").astype(np.uint8) for c, e in zip(columns, edges)])


def bin_counts(edges: Sequence[np.ndarray]) -> list[int]:
    return [len(e) + 1 for e in edges]


def chunks(rows: int, size: int = CHUNK) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, rows, size))


def summed_together(sizes: Sequence[int], most: int) -> list[list[int]]:
    """All features, in groups whose bins have at most ``most`` combinations; one feature may have more."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        fitting = (g for g in groups if sizes[feature] * np.prod([sizes[f] for f in g]) <= most)
        group = next(fitting, None)
        if group is None:
            groups.append([feature])
        else:
            group.append(feature)
    return groups


def bin_sums(bins: np.ndarray, node: np.ndarray, nodes: np.ndarray, weight: np.ndarray, target: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Weight, and weighted target, by feature, node (those in ``nodes``) and bin.

    ``sizes`` are the numbers of bins. Weights are counts, or tell whether a row takes part. Features
    of few bins are counted by their combinations, which takes one pass for several of them.
    """
    width = len(nodes)
    slots = np.full(max(nodes.max(), node.max(initial=0)) + 1, -1)
    slots[nodes] = np.arange(width)
    groups = summed_together(sizes, min(JOINT, 8 * JOINT // width))
    joint = [np.zeros((2, width * int(np.prod([sizes[f] for f in group])))) for group in groups]
    for part in chunks(len(target), max(CHUNK, 2 * max(sums.shape[1] for sums in joint))):
        slot = slots[node[part]]
        rows = np.flatnonzero((slot >= 0) & (weight[part] > 0))
        slot, amount = slot[rows], target[part][rows].astype(np.float64)
        count = None if weight.dtype == bool else weight[part][rows]
        amount = amount if count is None else amount * count
        for group, sums in zip(groups, joint):
            code = bins[group[0], part].astype(np.uint16)
            for f in group[1:]:
                code = code * np.uint16(sizes[f]) + bins[f, part]
            place = slot * (sums.shape[1] // width) + code[rows]
            sums[0] += np.bincount(place, count, sums.shape[1])
            sums[1] += np.bincount(place, amount, sums.shape[1])
    single = np.zeros((2, len(bins), width, max(sizes)))
    for group, sums in zip(groups, joint):
        sums = sums.reshape(2, width, *(sizes[f] for f in group))
        for axis, f in enumerate(group, start=2):
            single[:, f, :, : sizes[f]] = sums.sum(axis=tuple(a for a in range(2, sums.ndim) if a != axis))
    return single


def drawn_sums(bins: np.ndarray, node: np.ndarray, nodes: np.ndarray, drawn: np.ndarray, target: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """``bin_sums`` of the ``drawn`` rows, each counted once, in half the passes.

    Count and target of a row are added as one number: the count in its upper bits, the target below,
    in whole steps of at most 1/500,000 of the largest target. Such sums are exact for a chunk of rows.
    """
    width, one, most = len(nodes), 2.0**36, 2.0**19 - 1
    slots = np.full(max(nodes.max(), node.max(initial=0)) + 1, -1)
    slots[nodes] = np.arange(width)
    groups = summed_together(sizes, min(2 * JOINT, 8 * JOINT // width))
    single = np.zeros((2, len(bins), width, max(sizes)))
    for part in chunks(len(target)):
        step = max(float(np.abs(target[part]).max()), 1e-30) / most
        if len(slots) == 1:  # all rows are in the root
            rows, slot, counted = slice(None), 0, drawn[part]
        else:
            rows = np.flatnonzero((slots >= 0)[node[part]] & drawn[part])
            slot, counted = slots[node[part][rows]], True
        amount = (np.rint(target[part][rows] / np.float64(step)) + one) * counted
        for group in groups:
            code, span = bins[group[0], part].astype(np.uint16), int(np.prod([sizes[f] for f in group]))
            for f in group[1:]:
                code = code * np.uint16(sizes[f]) + bins[f, part]
            place = code[rows] if width == 1 else slot * span + code[rows]
            sums = np.bincount(place, amount, width * span).reshape(width, *(sizes[f] for f in group))
            for axis, f in enumerate(group, start=1):
                of_bins = sums.sum(axis=tuple(a for a in range(1, sums.ndim) if a != axis))
                count = np.rint(of_bins / one)
                single[0, f, :, : sizes[f]] += count
                single[1, f, :, : sizes[f]] += (of_bins - count * one) * step
    return single


def best_splits(sums: np.ndarray, min_leaf: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node: whether a split lessens the squared error, its feature, its cut, both sides' means, and which side is smaller."""
    left = np.cumsum(sums, axis=3)
    total = left[..., -1:]
    right = total - left
    allowed = (left[0] >= min_leaf) & (right[0] >= min_leaf) & (left[0] > 0) & (right[0] > 0)
    square = lambda side: side[1] ** 2 / np.where(side[0] > 0, side[0], 1)
    gain = np.where(allowed, square(left) + square(right) - square(total), 0).transpose(1, 0, 2)
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    node = np.arange(len(gain))
    feature, cut = np.divmod(best, sums.shape[3])
    sides = [side[:, feature, node, cut] for side in (left, right)]
    means = [amount / np.maximum(count, 1e-300) for count, amount in sides]
    return flat[node, best] > 1e-9, feature, cut, np.stack(means, axis=1), (sides[1][0] < sides[0][0]).astype(int)


def grow(sums: Callable[[Tree, np.ndarray], np.ndarray], depth: int, min_leaf: float) -> Tree:
    """A tree of at most ``depth`` levels of splits.

    ``sums`` gets the tree so far and some of its leaves, and returns the ``bin_sums`` of all rows in
    these. Of two siblings only the smaller one is asked for: the other has the rest of its parent.
    """
    tree, start, parents, smaller = Tree(), 0, None, None
    for level in range(depth):
        nodes, found = np.arange(start, len(tree.value)), []
        for part in chunks(len(nodes), NODES):
            if parents is None:
                of_nodes = sums(tree, nodes[part])
            else:
                of_nodes, of_smaller = np.repeat(parents, 2, axis=2), sums(tree, nodes[smaller])
                of_nodes[:, :, smaller ^ 1] -= of_smaller
                of_nodes[:, :, smaller] = of_smaller
            if level == 0:
                tree.value[0] = of_nodes[1, 0].sum() / max(of_nodes[0, 0].sum(), 1e-300)
            found.append(best_splits(of_nodes, min_leaf))
        splits, feature, cut, means, side = (np.concatenate(parts) for parts in zip(*found))
        if not splits.any():
            break
        smaller = 2 * np.arange(splits.sum()) + side[splits]
        parents = of_nodes[:, :, splits] if 2 * len(smaller) <= NODES and len(found) == 1 else None
        start, split = len(tree.value), start + np.flatnonzero(splits)
        tree.split(split, feature[splits], cut[splits], means[splits])
    return tree


def grow_here(bins: np.ndarray, weight: np.ndarray, target: np.ndarray, depth: int, min_leaf: float, sizes: Sequence[int]) -> Tree:
    """``grow`` on rows that are all in this task."""
    node, reached = None, 0

    def sums(tree: Tree, nodes: np.ndarray) -> np.ndarray:
        nonlocal node, reached
        if reached < len(tree.value):
            node, reached = tree.reach(bins, node), len(tree.value)
        return bin_sums(bins, node, nodes, weight, target, sizes)

    return grow(sums, depth, min_leaf)


def bin_edges(rows: DataFrame, columns: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """At most ``max_bins - 1`` edges per column: all values of a sample if they are few, else its quantiles.

    The sample goes by a hash of the values, so that the same rows always give the same edges.
    """
    count = rows.count()
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000))
    sample = rows.where(spread < max(1, round(1e6 * EDGE_SAMPLE / count))) if count > EDGE_SAMPLE else rows
    values, edges = sample.select(*columns).toArrow().to_pandas(), []
    for column in columns:
        known = np.sort(values[column].dropna().to_numpy())
        distinct = np.unique(known)
        if len(distinct) > max_bins - 1:
            distinct = np.unique(known[np.linspace(0, len(known) - 1, max_bins + 1).astype(int)[1:-1]])
        edges.append(distinct)
    return edges


def _batch(trees: Sequence[Tree]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*(tree.lists() for tree in trees))], names=["feature", "cut", "child", "value"])


def _counted(rows: DataFrame, columns: Sequence[str], edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins, label and count of rows that were counted by their values."""
    known = rows.select(*columns, LABEL, WEIGHT).toArrow().to_pandas().sort_values([*columns, LABEL], ignore_index=True)
    return to_bins([known[c].to_numpy() for c in columns], edges), known[LABEL].to_numpy(), known[WEIGHT].to_numpy(np.int64)


def _in_tasks(rows: DataFrame, columns: Sequence[str], edges: list[np.ndarray], tasks: int, train: Callable[..., list[Tree]]) -> TreeSum:
    """The trees that ``train(number, bins, label, count)`` gives in each of the ``tasks``."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(_counted(rows, columns, edges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield _batch(train(number, *shared.value))

    fitted = spark.range(0, tasks, 1, tasks).mapInArrow(run, TREE_COLUMNS).collect()
    shared.unpersist()
    return TreeSum.of(columns, edges, [list(tree) for tree in fitted])


def fit_forest(rows: DataFrame, columns: Sequence[str], trees: int, depth: int, seed: int, max_bins: int) -> TreeSum:
    """The mean of trees on bootstrap samples of counted rows, with every feature tried at each split."""

    def train(number: int, bins: np.ndarray, label: np.ndarray, count: np.ndarray) -> list[Tree]:
        weight = np.random.default_rng([seed, number]).poisson(count).astype(float)
        drawn = np.flatnonzero(weight)
        tree = grow_here(np.ascontiguousarray(bins[:, drawn]), weight[drawn], label[drawn], depth, 1, sizes)
        tree.value /= trees
        return [tree]

    edges = bin_edges(rows, columns, max_bins)
    sizes = bin_counts(edges)
    return _in_tasks(rows, columns, edges, trees, train)


def equal_bins(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts rows of equal bins together, and where in it each such group begins."""
    order = np.lexsort(bins)
    differs = np.zeros(len(order), bool)
    differs[:1] = True
    for feature in bins:
        differs[1:] |= np.diff(feature[order]) != 0
    return order, np.flatnonzero(differs)


def fit_boosted_counts(rows: DataFrame, columns: Sequence[str], params: BoostingParams, max_bins: int) -> TreeSum:
    """``fit_boosted`` for counted rows, or at most ``ONE_TASK`` others.

    A tree cannot tell rows of equal bins apart, so on counted rows it is grown on their number and mean.
    """

    def train(_: int, bins: np.ndarray, label: np.ndarray, count: np.ndarray) -> list[Tree]:
        mean, draw = np.average(label, weights=count), np.random.default_rng(params.seed)
        order, first = equal_bins(bins) if count.max() > 1 else (np.arange(len(count)),) * 2
        cells, size = np.ascontiguousarray(bins[:, order[first]]), np.diff(first, append=len(order))
        trees, missing = [Tree(value=[mean])], label[order] - mean
        for _ in range(params.n_estimators):
            drawn = (draw.binomial(count, params.subsample) if params.subsample < 1 else count)[order].astype(float)
            weight, total = np.add.reduceat(drawn, first), np.add.reduceat(drawn * missing, first)
            tree = grow_here(cells, weight, total / np.maximum(weight, 1), params.max_depth, params.min_samples_leaf, sizes)
            tree.value *= params.learning_rate
            missing -= np.repeat(tree.predict(cells), size)
            trees.append(tree)
        return trees

    edges = bin_edges(rows, columns, max_bins)
    sizes = bin_counts(edges)
    return _in_tasks(rows, columns, edges, 1, train)


Block = tuple[tuple[int, int], np.ndarray, np.ndarray]  # its place, the bins and what the trees still miss


def _blocks(rows: DataFrame, columns: Sequence[str], edges: list[np.ndarray], mean: float, tasks: int) -> RDD[Block]:
    """The rows, spread evenly over ``tasks`` and in a fixed order within each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, missing, order = [], [], []
        for batch in batches:
            *values, label, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bins.append(to_bins(values, edges))
            missing.append((label - mean).astype(np.float32))
            order.append(key)
        if not bins:
            return
        bins, missing = np.concatenate(bins, axis=1), np.concatenate(missing)
        order = np.lexsort((missing, np.concatenate(order)))
        for number, part in enumerate(chunks(len(order), BLOCK)):
            of_block = bins[:, order[part]].tobytes(), missing[order[part]].tobytes()
            yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "number": number, "bins": of_block[0], "missing": of_block[1]}])

    def block(row) -> Block:
        return (row.task, row.number), np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1), np.frombuffer(row.missing, np.float32)

    spread = rows.select(*columns, LABEL, F.xxhash64(*columns)).repartition(tasks)
    return spread.mapInArrow(pack, "task BIGINT, number BIGINT, bins BINARY, missing BINARY").rdd.map(block)


def _without(trees: Sequence[Tree]) -> Callable[[Block], Block]:
    """Takes the trees' values off what is still missing."""
    values = [tree.value.astype(np.float32) for tree in trees]

    def update(block: Block) -> Block:
        place, bins, missing = block
        if trees:
            missing = missing.copy()
            for part in chunks(len(missing)):
                for tree, value in zip(trees, values):
                    missing[part] -= value.take(tree.reach(bins[:, part]))
        return place, bins, missing

    return update


def fit_boosted(rows: DataFrame, columns: Sequence[str], params: BoostingParams, max_bins: int) -> TreeSum:
    """Squared-loss boosting: the mean label, and shrunken trees fitted to what is still missing.

    ``rows`` hold the feature ``columns`` and the label as doubles.
    """
    spark = rows.sparkSession
    work_dir(spark)  # sets the checkpoint folder
    edges, (count, mean) = bin_edges(rows, columns, max_bins), rows.agg(F.count("*"), F.avg(LABEL)).first()
    sizes, tasks = bin_counts(edges), max(1, min(spark.sparkContext.defaultParallelism, count // SHARE))
    before, blocks = None, _blocks(rows, columns, edges, mean, tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees, recent = [Tree(value=[mean])], []
    for number in range(params.n_estimators):

        def sums(tree: Tree, nodes: np.ndarray) -> np.ndarray:
            def of_task(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
                total, summed = np.zeros((2, len(columns), len(nodes), max(sizes))), drawn_sums if len(nodes) <= SMALL else bin_sums
                for place, bins, missing in map(_without(recent), blocks):
                    draw = np.frombuffer(np.random.default_rng([params.seed, number, *place]).bytes(2 * len(missing)), np.uint16)
                    total += summed(bins, tree.reach(bins), nodes, draw < params.subsample * 2**16, missing, sizes)
                yield total

            return sum(blocks.mapPartitions(of_task).collect())

        tree = grow(sums, params.max_depth, params.min_samples_leaf)
        tree.value *= params.learning_rate
        trees.append(tree)
        recent = [*recent, tree]
        if (number + 1) % TAKEN_OFF == 0:
            if before is not None:
                before.unpersist()
            before, blocks, recent = blocks, blocks.map(_without(recent)).persist(StorageLevel.MEMORY_AND_DISK_DESER), []
            if (number + 1) % CHECKPOINT == 0:
                blocks.checkpoint()
    for kept in (before, blocks):
        if kept is not None:
            kept.unpersist()
    return TreeSum.of(columns, edges, [tree.lists() for tree in trees])


class TreeSum(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model: adds a ``prediction`` column, the sum of its trees' values."""

    columns = Param(Params._dummy(), "columns", "feature columns, in order")
    edges = Param(Params._dummy(), "edges", "bin edges of each feature")
    trees = Param(Params._dummy(), "trees", "feature, cut, child and value of each tree's nodes")

    @classmethod
    def of(cls, columns: Sequence[str], edges: list[np.ndarray], trees: list[list[list]]) -> TreeSum:
        return cls()._set(columns=list(columns), edges=[e.tolist() for e in edges], trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges = [np.asarray(e, np.float64) for e in self.getOrDefault(self.edges)]
        trees = [Tree(*tree) for tree in self.getOrDefault(self.trees)]

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            bins = to_bins([c.to_numpy(np.float64) for c in columns], edges)
            return pd.Series(sum(tree.predict(bins) for tree in trees))

        return dataset.withColumn("prediction", predicted(*(F.col(c).cast("double") for c in self.getOrDefault(self.columns))))
