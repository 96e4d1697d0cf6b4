"""Grow boosted trees on rows that are spread over tasks.

Feature values are small codes: 0 for missing, then the value's bin. Each task keeps its share of
the rows for the whole fit. For every split the tasks add up their gradient histograms, one per
feature, and all take the same decisions. Trees grow best-first: the leaves with the highest gains are
split next, a few at once, until a tree has its number of leaves. Each split learns on which side missing
values belong.

Tasks of one fit run together as a barrier stage, in which a lost executor restarts the fit. They exchange
histograms, whose size does not grow with the rows, as short-lived files in the shared checkpoint folder:
nothing passes through the driver, and no task waits for the second that a barrier message takes. A fit
that needs one task exchanges nothing.

Several fits on the same rows, such as those of a cross-validation, can share one stage. While one of them waits
for the histograms of other tasks, the others go on.
"""

from __future__ import annotations

import base64
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from riskweave.session import delete_folder, output_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Codes (rows times features) that one task holds; more rows go to more tasks.
CELLS_PER_TASK = 10_000_000
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold int, missing_left boolean, left int, right int, "
    "value double, count double, gain double, base double"
)
#: Leaves that are split before the next exchange.
SPLITS_AT_ONCE = 4
#: Steps of the log-odds between -10 and 10 by which validation rows are ranked while a fit runs.
SCORE_STEPS = 8192
#: From so many rows on, histograms are counted for two features at a time, except in leaves with fewer rows than pairs of codes.
ROWS_FOR_PAIRS = 20_000


class Grower:
    """Trees on one task's rows. ``total`` adds an array up over all tasks."""

    def __init__(self, codes: np.ndarray, label: np.ndarray, weight: np.ndarray, settings, min_leaf: int, total: Callable, task: int):
        self.codes = np.ascontiguousarray(codes.T)  # shared with other fits if it is in this order already
        self.label, self.weight, self.s, self.min_leaf = label, weight, settings, min_leaf
        self.total, self.task = total, task
        self.n_bins = int(settings.max_bins) + 2
        self.fitted = np.flatnonzero(weight > 0)
        self.checked = np.flatnonzero(weight == 0) if settings.patience else np.zeros(0, dtype=np.intp)
        positive, everything = total(np.array([(weight * label).sum(), weight.sum()]))
        share = min(max(positive / max(everything, 1e-12), 1e-6), 1 - 1e-6)
        self.base = float(np.log(share / (1 - share)))
        self.margin = np.full(len(label), self.base)

    def trees(self) -> Iterator[list[tuple]]:
        best, best_tree = -1.0, 0
        self.best = self.s.n_trees
        for tree in range(self.s.n_trees):
            yield self._tree(tree)
            if self.s.patience:
                auc = self._validation_auc()
                if auc > best:
                    best, best_tree, self.best = auc, tree, tree + 1
                elif tree - best_tree >= self.s.patience:
                    return

    def _tree(self, tree: int) -> list[tuple]:
        s = self.s
        share = 1.0 / (1.0 + np.exp(-self.margin))
        self.gradient, self.hessian = self.weight * (share - self.label), self.weight * share * (1 - share)
        n_features = len(self.codes)
        self.features = np.arange(n_features)
        if s.feature_fraction < 1:
            chosen = np.random.default_rng([s.seed, tree]).choice(n_features, max(1, round(s.feature_fraction * n_features)), replace=False)
            self.features = np.sort(chosen)
        self.pairs = []
        if len(self.fitted) >= ROWS_FOR_PAIRS:
            first, second = self.features[: len(self.features) // 2 * 2].reshape(-1, 2).T
            self.pairs = [self.codes[a] * np.uint16(self.n_bins) + self.codes[b] for a, b in zip(first, second)]
        rows, rest = self.fitted, self.checked
        if s.subsample < 1:
            drawn = np.random.default_rng([s.seed, tree, self.task]).random(len(rows)) < s.subsample
            rows, rest = rows[drawn], np.concatenate((rest, rows[~drawn]))

        histogram = self.total(self._histogram(rows))
        sums = histogram[:, 0].sum(axis=1)
        nodes = [self._leaf(sums)]
        waiting: list[tuple] = []
        members = {0: (rows, rest)}
        self._consider(waiting, 0, histogram, sums, 0)
        while waiting and len(members) < s.leaves:
            grown, parts = [], []
            splits = min(SPLITS_AT_ONCE, len(waiting), s.leaves - len(members))
            full = len(members) + splits == s.leaves
            for _ in range(splits):
                _, node, depth, histogram, (gain, at, threshold, missing_left, left_sums) = heappop(waiting)
                feature = int(self.features[at])
                sides = []
                for group in members.pop(node):
                    code = self.codes[feature][group]
                    goes_left = np.where(code == 0, missing_left, code <= threshold)
                    sides.append((group[goes_left], group[~goes_left]))
                children = (len(nodes), len(nodes) + 1)
                sums = (left_sums, histogram[:, 0].sum(axis=1) - left_sums)
                nodes += [self._leaf(sums[0]), self._leaf(sums[1])]
                nodes[node] = (feature, int(threshold), bool(missing_left), *children, nodes[node][5], nodes[node][6], float(gain))
                members[children[0]], members[children[1]] = zip(*sides)
                small = int(sums[1][2] < sums[0][2])
                if not full and depth + 1 < s.max_depth and sums[1 - small][2] >= 2 * self.min_leaf:
                    grown.append((children, small, histogram, sums, depth + 1))
                    parts.append(self._histogram(members[children[small]][0]))
            # The larger child's histogram is what the smaller one leaves of the parent's.
            for (children, small, histogram, sums, depth), part in zip(grown, self.total(np.stack(parts)) if parts else []):
                for child, own in ((small, part), (1 - small, histogram - part)):
                    self._consider(waiting, children[child], own, sums[child], depth)
        for node, groups in members.items():
            for group in groups:
                self.margin[group] += nodes[node][5]
        return nodes

    def _leaf(self, sums: np.ndarray) -> tuple:
        value = -self.s.learning_rate * self._shrunk(sums[0]) / (sums[1] + self.s.l2 + 1e-12)
        return (-1, 0, False, -1, -1, float(value), float(sums[2]), -1.0)

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return np.sign(gradient) * np.maximum(np.abs(gradient) - self.s.l1, 0.0) if self.s.l1 else gradient

    def _histogram(self, rows: np.ndarray) -> np.ndarray:
        """Sums of gradients, hessians and rows by feature and code."""
        k, n = len(self.features), self.n_bins
        values = (self.gradient[rows], self.hessian[rows], None)
        out = np.zeros((3, k, n))
        if len(rows) < 1000:
            cells = (self.codes[np.ix_(self.features, rows)] + np.arange(0, k * n, n)[:, None]).ravel()
            for kind, value in enumerate(values):
                out[kind] = np.bincount(cells, None if value is None else np.tile(value, k), k * n).reshape(k, n)
            return out
        paired = len(self.pairs) if len(rows) >= n * n else 0
        every = len(rows) == len(self.label)
        for i in range(paired):
            cells = (self.pairs[i] if every else self.pairs[i].take(rows)).astype(np.intp)
            for kind, value in enumerate(values):
                both = np.bincount(cells, value, n * n).reshape(n, n)
                out[kind, 2 * i], out[kind, 2 * i + 1] = both.sum(axis=1), both.sum(axis=0)
        for i in range(2 * paired, k):
            cells = self.codes[self.features[i]].take(rows).astype(np.intp)
            for kind, value in enumerate(values):
                out[kind, i] = np.bincount(cells, value, n)
        return out

    def _consider(self, waiting: list, node: int, histogram: np.ndarray, sums: np.ndarray, depth: int) -> None:
        if sums[2] < 2 * self.min_leaf:
            return
        left = np.cumsum(histogram[:, :, 1:-1], axis=2)
        missing = histogram[:, :, :1]
        sides = np.stack((left, left + missing), axis=1) if missing[2].any() else left[:, None]
        gradient, hessian, count = sides
        l2 = self.s.l2 + 1e-12
        fits = (count >= self.min_leaf) & (sums[2] - count >= self.min_leaf)
        gain = np.square(self._shrunk(gradient)) / (hessian + l2) + np.square(self._shrunk(sums[0] - gradient)) / (np.maximum(sums[1] - hessian, 0) + l2)
        gain = np.where(fits, gain, -1.0)
        best = int(gain.argmax())
        side, feature, bin_ = np.unravel_index(best, gain.shape)
        gained = gain.flat[best] - float(self._shrunk(sums[0])) ** 2 / (sums[1] + l2)
        if fits.flat[best] and gained > 1e-9:
            split = (gained, feature, bin_ + 1, side == 1, sides[:, side, feature, bin_].copy())
            heappush(waiting, (-gained, node, depth, histogram, split))

    def _validation_auc(self) -> float:
        """ROC-AUC of the rows without weight, from counts by score."""
        step = np.clip((self.margin[self.checked] + 10) * (SCORE_STEPS / 20), 0, SCORE_STEPS - 1).astype(np.intp)
        positive = self.label[self.checked] == 1
        counts = self.total(np.stack([np.bincount(step[kind], minlength=SCORE_STEPS).astype(float) for kind in (positive, ~positive)]))
        below = np.cumsum(counts[1]) - counts[1] / 2
        return float((counts[0] * below).sum() / max(counts[0].sum() * counts[1].sum(), 1.0))


def _total_by_messages(values: np.ndarray) -> np.ndarray:
    parts = BarrierTaskContext.get().allGather(base64.b64encode(np.ascontiguousarray(values, dtype=float).tobytes()).decode())
    return sum(np.frombuffer(base64.b64decode(part)) for part in parts).reshape(values.shape)


class FolderTotal:
    """Adds arrays up over the tasks of a barrier stage: each writes its own to ``folder`` and reads all."""

    def __init__(self, store: fs.FileSystem, folder: str, task: int, tasks: int):
        self.store, self.folder, self.task, self.tasks, self.step = store, folder, task, tasks, 0

    def __call__(self, values: np.ndarray) -> np.ndarray:
        own = f"{self.folder}/{self.task}-{self.step}"
        with self.store.open_output_stream(f"{own}.part") as file:
            file.write(np.ascontiguousarray(values, dtype=float).tobytes())
        self.store.move(f"{own}.part", own)
        total = sum(self._read(f"{self.folder}/{task}-{self.step}") for task in range(self.tasks))
        # Whoever wrote for this step has read all files of the one before.
        if self.step:
            self.store.delete_file(f"{self.folder}/{self.task}-{self.step - 1}")
        self.step += 1
        return total.reshape(values.shape)

    def _read(self, path: str) -> np.ndarray:
        pause = 0.001
        while self.store.get_file_info(path).type == fs.FileType.NotFound:
            time.sleep(pause)
            pause = min(2 * pause, 0.02)
        with self.store.open_input_stream(path) as file:
            return np.frombuffer(file.read())


def _totals_of_tasks(folder: str, fits: int) -> list[Callable]:
    """How this task adds up, for each fit: by files, or by barrier messages where Python can't write to the folder."""
    context = BarrierTaskContext.get()
    attempt = context.allGather(uuid.uuid4().hex)[0]
    try:
        store, path = fs.FileSystem.from_uri(folder)
        for part in (f"task-{context.partitionId()}", *[f"fit-{fit}" for fit in range(fits)]):
            store.create_dir(f"{path}/{attempt}/{part}")
        reached = "yes"
    except (OSError, ValueError, NotImplementedError):
        reached = "no"
    tasks = len(reports := context.allGather(reached))
    seen = "no" not in reports and all(store.get_file_info(f"{path}/{attempt}/task-{t}").type == fs.FileType.Directory for t in range(tasks))
    if set(context.allGather(str(seen))) != {"True"}:
        return [_total_by_messages] * fits
    return [FolderTotal(store, f"{path}/{attempt}/fit-{fit}", context.partitionId(), tasks) for fit in range(fits)]


def tasks_of_fit(spark: SparkSession, n_rows: int, n_columns: int) -> int:
    return min(-(-n_rows * n_columns // CELLS_PER_TASK) or 1, spark.sparkContext.defaultParallelism)


def grow(rows: DataFrame, tasks: int, columns: list[int], fits: Sequence[tuple]) -> list[pd.DataFrame]:
    """Fit on ``x`` (codes as bytes), ``y`` and ``w``, and return per fit one row per node of its trees.

    ``fits`` has the settings and the least rows of a leaf for each fit, and ``w`` an array with the row's
    weight in each. Rows with weight 0 take no part. If the settings name a patience, growth stops after so many
    trees without a higher ROC-AUC on them, and the trees up to the highest are returned. Only the
    ``columns`` of ``x`` are used. Equal input gives equal trees, in whatever order it comes.
    """
    folder = f"{output_root(rows.sparkSession)}/exchanges/{uuid.uuid4().hex}" if tasks > 1 else ""
    schema = f"fit int, {NODE_SCHEMA}"

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b"".join(b["x"].to_pylist()), b["y"].to_numpy(), b["w"].flatten().to_numpy()) for b in batches if b.num_rows]
        label, weights = (np.concatenate([np.zeros(0), *[p[i] for p in parts]]) for i in (1, 2))
        weights = np.ascontiguousarray(weights.reshape(len(label), len(fits)).T)
        codes = np.frombuffer(b"".join(p[0] for p in parts), dtype=np.uint8)
        codes = codes.reshape(len(label), -1)[:, columns] if len(label) else np.zeros((0, len(columns)), np.uint8)
        codes = np.asfortranarray(codes)
        task = BarrierTaskContext.get().partitionId() if tasks > 1 else 0
        totals = _totals_of_tasks(folder, len(fits)) if tasks > 1 else [lambda values: values] * len(fits)

        def nodes_of_fit(i: int) -> list[tuple]:
            grower = Grower(codes, label, weights[i], *fits[i], totals[i], task)
            trees = list(grower.trees())
            return [(i, t, k, *node, grower.base) for t, tree in enumerate(trees[: grower.best]) for k, node in enumerate(tree)]

        # Barrier messages of different fits must not mix.
        with ThreadPoolExecutor(1 if _total_by_messages in totals else len(fits)) as pool:
            nodes = [node for found in pool.map(nodes_of_fit, range(len(fits))) for node in found]
        if task == 0:
            names = [field.split()[0] for field in schema.split(", ")]
            types = [{"int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64()}[field.split()[1]] for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(zip(*nodes), types)], names=names)

    shares = rows.select("x", "y", "w").repartition(tasks, "x", "y", "w").sortWithinPartitions("x", "y", "w")
    # The models' nodes: at most twice the leaves of all trees.
    try:
        nodes = shares.mapInArrow(fit, schema, barrier=tasks > 1).toPandas()
    finally:
        if folder:
            delete_folder(rows.sparkSession, folder)
    nodes["feature"] = np.where(nodes["feature"] >= 0, np.array(columns)[nodes["feature"].clip(0)], -1)
    return [nodes[nodes["fit"] == i].drop(columns="fit") for i in range(len(fits))]
