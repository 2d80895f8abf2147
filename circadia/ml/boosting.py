"""Gradient boosting of many models side by side over one binned table.

Cross-fitting compares several presets on several folds of the same rows. All of these models grow here
together: one pass over the table finds the next level of every model's current tree, so the number of
Spark jobs depends on the longest model, not on how many there are. Models keep growing from the trees they
have until their held-out loss stops falling; no tree is fitted twice. A table of up to TASK_BLOCKS blocks needs
no passes: its models grow in parallel, each in one task. Up to there the start of a pass costs more than its sums.

The table is packed into blocks of binned features. A pass sums gradients per (tree node, feature, bin) in
every block and adds the sums up on the executors. The driver sees only these sums, whose size depends on
features, bins and leaves, and picks the splits. Every REFRESH rounds the blocks take up the predictions of
the trees grown so far and are checkpointed, so a lost executor costs at most the trees since then.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circadia.ml.design import feature_cells
from circadia.ml.presets import BoostPreset
from circadia.session import materialize

BINS = 64
BLOCK_ROWS = 1 << 16
TASK_BLOCKS = 4
REFRESH = 16
#: Share of the training rows that a preset with ``own_rows`` sets aside to decide when to stop.
OWN_SHARE = 0.1
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Tree(NamedTuple):
    """Nodes in order of growth. ``feature`` is -1 at a leaf; a row goes to ``left`` + 1 if its bin is above ``cut``."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row of binned features."""
        node, rows = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        while (inner := self.feature[node] >= 0).any():
            node = np.where(inner, self.left[node] + (bins[rows, self.feature[node]] > self.cut[node]), node)
        return node


@dataclass(frozen=True)
class Task:
    """One model to grow: its preset, the fold it must not learn from (0: none), and row weights per class.

    ``classes`` is 0 for squared-error regression, otherwise the number of classes, which are boosted together.
    """

    name: str
    preset: BoostPreset
    fold: int = 0
    weights: dict[int, float] | None = None
    classes: int = 0

    def roles(self, block: dict) -> tuple[np.ndarray, np.ndarray]:
        """Which rows the model learns from, and which decide when it stops."""
        held = block["fold"] == self.fold
        if self.preset.own_rows:
            own = _uniform(block["key"], np.uint64(self.preset.seed)) < OWN_SHARE
            return ~held & ~own, ~held & own
        return ~held, held

    def row_weights(self, label: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.ones(len(label))
        known = np.array([self.weights.get(c, 1.0) for c in range(int(max(self.weights, default=0)) + 1)] + [1.0])
        return known[np.clip(label.astype(int), 0, len(known) - 1)]


@dataclass
class Grown:
    """A model cut at its best round, and its held-out loss after every round that was grown.

    The loss is the root mean squared error of a regressor and the mean log loss of a classifier.
    """

    model: BoostedTrees
    rounds: int
    curve: list[float]


@dataclass
class _State:
    base: np.ndarray
    trees: list[list[Tree]] = field(default_factory=list)  # per round, one tree per output
    curve: list[float] = field(default_factory=list)
    gains: np.ndarray | None = None


def _uniform(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """A number in [0, 1) for every row, the same however rows are dealt to blocks."""
    mixed = (keys ^ salt) * GOLDEN
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def feature_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper bounds of each feature's bins: quantiles of its values. A constant or empty feature has none."""
    cells = rows.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias(f"f{k}") for k, c in enumerate(features)])
    shares = [k / (BINS - 1) for k in range(1, BINS - 1)]
    return [np.unique(q) for q in cells.approxQuantile(cells.columns, shares, 0.25 / BINS)]


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin 0 for a missing value, else 1 plus the number of edges below it."""
    out = np.empty(values.shape, dtype=np.uint8)
    for k, bounds in enumerate(edges):
        out[:, k] = np.where(np.isnan(values[:, k]), 0, 1 + np.searchsorted(bounds, values[:, k], "left"))
    return out


def _blocks(rows: DataFrame, features: list[str], label: str, edges: list[np.ndarray], id_col: str):
    """The table as an RDD of dictionaries of arrays; only binned features, label, fold and a row key."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if rows := sum(map(len, parts)):
            x, y, fold, key = (np.concatenate([part[c].to_numpy() for part in parts]) for c in ("x", "y", "fold", "key"))
            bins = binned(np.array(x.tolist(), dtype=float).reshape(rows, len(edges)), edges)
            columns = {"bins": bins, "label": y, "fold": fold.astype(np.int16), "key": key.astype(np.int64).view(np.uint64)}
            stream = io.BytesIO()
            np.savez(stream, **columns)
            yield pd.DataFrame({"block": [stream.getvalue()]})

    x = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in features])
    fold = F.col("fold").cast("int") if "fold" in rows.columns else F.lit(-1)
    cells = rows.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("y"), fold.alias("fold"), F.xxhash64(id_col).alias("key"), x.alias("x"))
    count = 1 + cells.count() // BLOCK_ROWS
    packed = materialize(cells.repartition(count, "key").mapInPandas(pack, "block binary"))
    return packed.rdd.map(lambda r: dict(np.load(io.BytesIO(r["block"]))))


def _with_trees(margins: list[np.ndarray], trees: list[list[list[Tree]]], bins: np.ndarray) -> list[np.ndarray]:
    """Each model's predictions with those of more rounds added."""
    out = []
    for margin, rounds in zip(margins, trees):
        margin = margin.copy()
        for outputs in rounds:
            for k, tree in enumerate(outputs):
                margin[:, k] += tree.value[tree.leaves(bins)]
        out.append(margin)
    return out


def probabilities(margin: np.ndarray) -> np.ndarray:
    odds = np.exp(margin - margin.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _losses(task: Task, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    if not task.classes:
        return (margin[:, 0] - label) ** 2
    return -np.log(np.maximum(probabilities(margin)[np.arange(len(label)), label.astype(int)], 1e-15))


def _slopes(task: Task, margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the weighted loss, one column per output."""
    weights = task.row_weights(label)[:, None]
    if not task.classes:
        return weights * (margin - label[:, None]), np.broadcast_to(weights, margin.shape)
    p = probabilities(margin)
    return weights * (p - (label.astype(int)[:, None] == np.arange(task.classes))), weights * np.maximum(p * (1 - p), 1e-16)


def _add(a: dict, b: dict) -> dict:
    return {key: a[key] + b[key] for key in a}


def _root_sums(block: dict, tasks: list[Task]) -> dict:
    """Per model the weighted count and sum of labels it learns from, or its weighted count per class."""
    out = {}
    for at, task in enumerate(tasks):
        label = block["label"][task.roles(block)[0]]
        weights = task.row_weights(label)
        out[at] = np.bincount(label.astype(int), weights, task.classes) if task.classes else np.array([weights.sum(), weights @ label])
    return out


def _level_sums(block: dict, tasks: list[Task], going: dict[int, int], recent: list, grown: dict[int, list[Tree]], open_nodes: dict[int, list[np.ndarray]], first: bool) -> dict:
    """Per growing model and output the sums of (slope, curvature, rows) by open node, feature and bin.

    With the ``first`` level comes the held-out loss of the rounds grown so far.
    """
    bins, out = block["bins"], {}
    margins = _with_trees([block["margins"][at] for at in going], [recent[at] for at in going], bins)
    columns = np.arange(bins.shape[1])
    for (at, number), margin in zip(going.items(), margins):
        task = tasks[at]
        learns, decides = task.roles(block)
        if first:
            out[at, "loss"] = np.array([_losses(task, margin[decides], block["label"][decides]).sum(), decides.sum()])
        if task.preset.row_sample < 1:
            learns = learns & (_uniform(block["key"], np.uint64(task.preset.seed + 7919 * (number + 1))) < task.preset.row_sample)
        slope, curve = _slopes(task, margin, block["label"])
        for k, tree in enumerate(grown[at]):
            place = np.full(len(tree.feature), -1)
            place[open_nodes[at][k]] = np.arange(len(open_nodes[at][k]))
            node = place[tree.leaves(bins)]
            rows = np.flatnonzero(learns & (node >= 0))
            cells = ((node[rows, None] * len(columns) + columns) * (BINS + 1) + bins[rows]).ravel()
            size = len(open_nodes[at][k]) * len(columns) * (BINS + 1)
            sums = [np.bincount(cells, None if w is None else np.repeat(w[rows, k], len(columns)), size) for w in (slope, curve, None)]
            out[at, k] = np.stack(sums).reshape(3, -1, len(columns), BINS + 1)
    return out


def _split(tree: Tree, nodes: np.ndarray, sums: np.ndarray, preset: BoostPreset, tried: np.ndarray, gains: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The tree with its best open nodes split, and the new open nodes. Leaf values shrink with the preset's penalty."""
    worth = lambda g, h: np.where(h > 0, g * g / np.maximum(h + preset.penalty, 1e-12), 0.0)
    left = np.cumsum(sums, axis=3)[..., :-1]
    whole = sums.sum(axis=3, keepdims=True)
    right = whole - left
    gain = worth(left[0], left[1]) + worth(right[0], right[1]) - worth(whole[0], whole[1])
    allowed = (np.minimum(left[2], right[2]) >= max(1, preset.min_leaf)) & tried[None, :, None]
    gain = np.where(allowed, gain, 0.0).reshape(len(nodes), -1)
    best = gain.argmax(axis=1)
    most = gain[np.arange(len(nodes)), best]
    room = len(nodes) if preset.leaves is None else preset.leaves - int((tree.feature < 0).sum())
    chosen = [n for n in np.argsort(-most, kind="stable")[: max(0, room)] if most[n] > 1e-12]
    feature, cut, first, value = (list(x) for x in tree)
    opened = []
    for n in chosen:
        f, at = divmod(int(best[n]), left.shape[3])
        gains[f] += most[n]
        feature[nodes[n]], cut[nodes[n]], first[nodes[n]] = f, at, len(feature)
        for side in (left, right):
            g, h = side[0, n, f, at], side[1, n, f, at]
            opened.append(len(feature))
            feature.append(-1), cut.append(0), first.append(0)
            value.append(-preset.learning_rate * g / max(h + preset.penalty, 1e-12))
    return Tree(np.array(feature), np.array(cut), np.array(first), np.array(value, dtype=float)), np.array(opened, dtype=int)


def _tried_features(preset: BoostPreset, number: int, count: int) -> np.ndarray:
    share = 1.0 if preset.column_sample == "all" else float(preset.column_sample)
    tried = np.zeros(count, dtype=bool)
    tried[np.random.default_rng([preset.seed, number]).permutation(count)[: max(1, round(share * count))]] = True
    return tried


def grow(rows: DataFrame, features: list[str], label: str, tasks: list[Task], id_col: str = "id") -> list[Grown]:
    """Grow every task's model over ``rows``, which hold a ``fold`` column if a task leaves a fold out.

    A model stops once ``preset.patience`` rounds in a row bring no lower held-out loss, or at
    ``preset.rounds``, and is cut at its best round. Without held-out rows or patience it keeps all
    rounds. Missing and NaN features form a bin of their own, below all values; rows without a label are
    left out. Without any rows, predictions are 0, or equal for all classes.
    """
    edges = feature_edges(rows, features)
    blocks = _blocks(rows, features, label, edges, id_col)
    width, count = len(features), blocks.getNumPartitions()
    if count > TASK_BLOCKS:
        table = _Table(blocks)
        states = _rounds(tasks, table, width)
        table.blocks.unpersist()
    else:
        # A task that holds all blocks adds up their sums itself: every model grows in a task of its own, without passes.
        copies = blocks.mapPartitionsWithIndex(lambda k, part: [(at, (k, block)) for block in part for at in range(len(tasks))]).partitionBy(max(1, len(tasks)), lambda at: at)

        def grown(part: Iterator) -> Iterator[tuple[int, _State]]:
            held = list(part)
            if held:
                at = held[0][0]
                yield at, _rounds([tasks[at]], _Blocks([block for _, (_, block) in sorted(held, key=lambda x: x[1][0])]), width)[0]

        found = dict(copies.mapPartitions(grown).collect())
        states = [found.get(at) or _State(_base(task, None), gains=np.zeros(width)) for at, task in enumerate(tasks)]
    return [_finished(task, state, features, edges) for task, state in zip(tasks, states)]


class _Blocks:
    """A table of few blocks, in the task that holds them. They take up trees after every round."""

    refresh = 1

    def __init__(self, blocks: list[dict]):
        self.blocks = blocks

    def total(self, sums) -> dict:
        return reduce(_add, map(sums, self.blocks))

    def start(self, bases: list[np.ndarray]) -> None:
        self.blocks = [{**b, "margins": [np.tile(base, (len(b["label"]), 1)) for base in bases]} for b in self.blocks]

    def take_up(self, trees: list) -> None:
        self.blocks = [{**b, "margins": _with_trees(b["margins"], trees, b["bins"])} for b in self.blocks]


class _Table:
    """A table of many blocks, whose sums are added up on the executors."""

    refresh = REFRESH

    def __init__(self, blocks):
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def total(self, sums) -> dict:
        return self.blocks.map(sums).treeReduce(_add)

    def start(self, bases: list[np.ndarray]) -> None:
        self._replace(lambda b: {**b, "margins": [np.tile(base, (len(b["label"]), 1)) for base in bases]})

    def take_up(self, trees: list) -> None:
        self._replace(lambda b: {**b, "margins": _with_trees(b["margins"], trees, b["bins"])})

    def _replace(self, change) -> None:
        """Blocks with new predictions, written to the shared checkpoint folder."""
        new = self.blocks.map(change).persist(StorageLevel.MEMORY_AND_DISK)
        new.checkpoint()
        new.count()
        self.blocks.unpersist()
        self.blocks = new


def _rounds(tasks: list[Task], table: _Blocks | _Table, width: int) -> list[_State]:
    """Grow all models, a level of every current tree at a time, until each has to stop."""
    roots = table.total(lambda b: _root_sums(b, tasks))
    states = [_State(_base(task, roots[at]), gains=np.zeros(width)) for at, task in enumerate(tasks)]
    table.start([s.base for s in states])
    settled, number, active = 0, 0, list(range(len(tasks)))
    while active:
        if number - settled >= table.refresh:
            table.take_up([s.trees[settled:] for s in states])
            settled = number
        recent = [s.trees[settled:] for s in states]
        going = {at: number for at in active}
        stump = Tree(np.array([-1]), np.array([0]), np.array([0]), np.array([0.0]))
        grown = {at: [stump] * len(states[at].base) for at in active}
        opened = {at: [np.array([0])] * len(states[at].base) for at in active}
        for level in range(max(tasks[at].preset.depth for at in active)):
            sums = table.total(lambda b: _level_sums(b, tasks, going, recent, grown, opened, not level))
            if not level and number:
                going = {at: number for at in going if _goes_on(tasks[at], states[at], sums[at, "loss"])}
            for at in going:
                preset = tasks[at].preset
                tried = _tried_features(preset, number, width)
                pairs = [_split(t, o, sums[at, k], preset, tried, states[at].gains) if len(o) else (t, o) for k, (t, o) in enumerate(zip(grown[at], opened[at]))]
                grown[at], opened[at] = [t for t, _ in pairs], [o for _, o in pairs]
            if not level:
                active = list(going)
            going = {at: number for at in going if level + 1 < tasks[at].preset.depth and any(len(o) for o in opened[at])}
            if not going:
                break
        for at in active:
            states[at].trees.append(grown[at])
        number += 1
    return states


def stopping_round(curve: list[float], patience: int) -> int:
    """The best round, from 1, when rounds end as soon as ``patience`` of them bring no new lowest loss."""
    best = 0
    for at, loss in enumerate(curve):
        if loss < curve[best]:
            best = at
        elif at - best >= patience:
            break
    return best + 1


def _base(task: Task, sums: np.ndarray | None) -> np.ndarray:
    """What a model predicts before its first tree: the mean label, or log shares, minus infinity for an absent class."""
    if sums is None or not sums.any():
        return np.zeros(task.classes or 1)
    with np.errstate(divide="ignore"):
        return np.log(sums / sums.sum()) if task.classes else np.array([sums[1] / sums[0]])


def _goes_on(task: Task, state: _State, loss: np.ndarray) -> bool:
    """Note the loss after the last round; false once the model has to stop."""
    if loss[1]:
        mean = loss[0] / loss[1]
        state.curve.append(float(mean if task.classes else np.sqrt(mean)))
    patience = task.preset.patience
    stuck = patience and state.curve and len(state.curve) >= stopping_round(state.curve, patience) + patience
    return len(state.trees) < task.preset.rounds and not stuck


def _finished(task: Task, state: _State, features: list[str], edges: list[np.ndarray]) -> Grown:
    patience = task.preset.patience
    rounds = stopping_round(state.curve, patience) if state.curve and patience else len(state.trees)
    return Grown(BoostedTrees.of(features, edges, state.base, state.trees[:rounds], state.gains), rounds, state.curve)


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A boosted model as a pipeline stage. It adds ``prediction``, and ``probability`` (array) if it has classes.

    The prediction of a classifier is its most probable class, the lowest on ties.
    """

    features = Param(Params._dummy(), "features", "names of the feature columns", TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "bins, trees and feature gains, packed as text", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._unpacked = None

    @classmethod
    def of(cls, features: list[str], edges: list[np.ndarray], base: np.ndarray, rounds: list[list[Tree]], gains: np.ndarray) -> BoostedTrees:
        trees = [tree for outputs in rounds for tree in outputs]
        parts = {name: np.concatenate([getattr(t, name) for t in trees]) if trees else np.empty(0) for name in Tree._fields}
        stream = io.BytesIO()
        np.savez_compressed(
            stream, base=base, gains=gains, sizes=np.array([len(t.feature) for t in trees], dtype=int),
            edges=np.concatenate([*edges, []]), bounds=np.array([len(e) for e in edges], dtype=int), **parts,
        )
        model = cls()
        model._set(features=list(features), trees=base64.b64encode(stream.getvalue()).decode())
        return model

    def _parts(self) -> tuple[dict, list[np.ndarray], list[list[Tree]]]:
        if self._unpacked is None:
            data = dict(np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.trees)))))
            ends = np.cumsum(data["sizes"])
            trees = [Tree(*(data[name][end - size : end] for name in Tree._fields)) for size, end in zip(data["sizes"], ends)]
            outputs = len(data["base"])
            self._unpacked = data, np.split(data["edges"], np.cumsum(data["bounds"])[:-1]), [trees[k : k + outputs] for k in range(0, len(trees), outputs)]
        return self._unpacked

    @property
    def getNumTrees(self) -> int:
        return len(self._parts()[2])

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the loss that all grown trees removed."""
        gains = self._parts()[0]["gains"]
        return DenseVector(gains / gains.sum() if gains.sum() else gains)

    @property
    def classes(self) -> int:
        """Number of classes, 0 for a regression."""
        outputs = len(self._parts()[0]["base"])
        return 0 if outputs == 1 else outputs

    def outputs(self, cells: np.ndarray) -> np.ndarray:
        """A row of outputs (a prediction, or class probabilities) for each row of features."""
        data, edges, rounds = self._parts()
        bins = binned(cells.reshape(len(cells), len(edges)), edges)
        found = _with_trees([np.tile(data["base"], (len(bins), 1))], [rounds], bins)[0]
        return probabilities(found) if self.classes else found

    def _transform(self, df: DataFrame) -> DataFrame:
        found = boosted_outputs([self], feature_cells(self.getOrDefault(self.features)))
        if not self.classes:
            return df.withColumn("prediction", found[0])
        scored = df.withColumn("probability", found)
        return scored.withColumn("prediction", (F.array_position("probability", F.array_max("probability")) - 1).cast("double"))


def boosted_outputs(models: list[BoostedTrees], cells: Column) -> Column:
    """The outputs of several models, one after another in one array, from one array of the features they share."""

    @F.pandas_udf("array<double>")
    def outputs(cells: pd.Series) -> pd.Series:
        table = np.array(cells.tolist(), dtype=float)
        return pd.Series(list(np.hstack([m.outputs(table) for m in models])))

    return outputs(cells)
