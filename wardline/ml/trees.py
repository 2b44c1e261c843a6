"""Classification trees of any size, split at exact thresholds.

A tree starts on rows that stay partitioned, cached as NumPy blocks (feature matrix,
0/1 label, and ``assign``: one number per row and grouping, such as a fold). Nodes of
more than LOCAL_ROWS rows are split by passes over all blocks:

1. Class counts between quantiles give the best split at a quantile, and for each
   interval the most that a split inside it could reach (the score is convex, so a
   corner of the possible counts bounds it).
2. Only intervals that could hold a better split are looked at value by value.

All smaller nodes are finished where their rows meet, each in one task: every
feature's rows are sorted once, and the sorted lists are split with the nodes, level
by level. Only the few large nodes are known to Spark's driver; the finished parts
are a table.

One search grows the trees of a whole range of least leaf sizes together: a split
that leaves s rows on its smaller side is the best one for every size up to s, so
the trees part only where they differ. Every smaller depth limit is a cut of the
same tree.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import scratch_path, ship_package

#: Rows per cached block, at most.
ROWS_PER_BLOCK = 100_000
#: Fewer rows aren't worth a block of their own.
LEAST_ROWS = 5_000
#: A node of at most so many training rows is finished in one task.
LOCAL_ROWS = 100_000
#: Intervals between quantiles of each feature, for larger nodes.
INTERVALS = 256
#: A model of at most so many nodes (20 bytes each) is sent to all tasks that score with it; rows are sent to a larger one.
SENT_NODES = 3_000_000
#: No depth limit.
DEEP = 1 << 30
#: A value that ``assign`` never takes.
NOBODY = -2


@dataclass(frozen=True)
class TreeSpec:
    """The rows that a tree learns from, and how it splits.

    It trains on rows whose ``assign[group]`` isn't negative and isn't ``hold``, and is
    evaluated on those where it is ``evaluate``. ``features`` are drawn at each node
    (all if None) among those that vary there. With ``random``, each gets one threshold
    drawn between its ends. ``bootstrap`` names the place in ``assign`` that holds a number
    of the row, from which its Poisson weight is drawn.
    """

    group: int = 0
    hold: int = NOBODY
    evaluate: int = NOBODY
    min_leaf: int = 1
    max_leaf: int = 1  # one tree for each least leaf size from min_leaf to this
    max_depth: int = DEEP
    features: int | None = None
    random: bool = False
    bootstrap: int | None = None
    seed: int = 0

    def weights(self, assign: np.ndarray) -> np.ndarray:
        own = assign[:, self.group]
        used = ((own >= 0) & (own != self.hold)).astype(float)
        return used if self.bootstrap is None else used * _poisson(assign[:, self.bootstrap], self.seed)

    def held(self, assign: np.ndarray) -> np.ndarray:
        return assign[:, self.group] == self.evaluate


def _poisson(numbers: np.ndarray, seed: int) -> np.ndarray:
    """Poisson(1) draws that depend on each row's number and the seed alone."""
    mixed = numbers.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    shares = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    return np.searchsorted(shares, mixed / 2.0**64, side="right").astype(float)


@dataclass
class Forest:
    """Nodes of trees in flat arrays. The right child stands behind the left one; a leaf has feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray  # of class 1 among the training rows of the node
    roots: np.ndarray

    def walk(self, x: np.ndarray, tree: int = 0) -> np.ndarray:
        """The leaf that each row reaches in one tree."""
        at = np.full(len(x), self.roots[tree])
        going = np.flatnonzero(self.feature[at] >= 0)
        while len(going):
            node = at[going]
            at[going] = self.left[node] + (x[going, self.feature[node]] > self.threshold[node])
            going = going[self.feature[at[going]] >= 0]
        return at

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The mean share of class 1 over all trees."""
        return np.mean([self.share[self.walk(x, t)] for t in range(len(self.roots))], axis=0)


def to_block(some: Iterable, d: int, g: int) -> list[tuple]:
    """One block of (features, label, assign) rows, or none."""
    some = list(some)
    if not some:
        return []
    x, y, a = zip(*some, strict=True)
    return [(np.asarray(x, float).reshape(-1, d), np.asarray(y, np.int64), np.asarray(a, np.int64).reshape(-1, g))]


def cache_blocks(rows: DataFrame, d: int, g: int, features: str = "features", label: str = "target", assign: str = "assign"):
    """The rows as cached NumPy blocks, one per partition."""
    ship_package(rows.sparkSession)
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    # As many blocks for each core, unless they would be tiny.
    rows = rows.repartition(max(1, min(cores * math.ceil(n / ROWS_PER_BLOCK / cores), math.ceil(n / LEAST_ROWS))))
    blocks = rows.select(features, F.col(label).cast("int"), assign).rdd.mapPartitions(lambda some: to_block(some, d, g))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def purity(n: np.ndarray, ones: np.ndarray, all_n: np.ndarray, all_ones: np.ndarray) -> np.ndarray:
    """What a split is chosen by: the larger, the lower the Gini impurity of both sides. Convex in the left side's counts."""
    out = 0.0
    for size, one in ((n, ones), (all_n - n, all_ones - ones)):
        out = out + (one * one + (size - one) * (size - one)) / np.maximum(size, 1)
    return out


def middle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A threshold between two values, of which the larger stays above it."""
    half = (a + b) / 2
    return np.where(half < b, half, a)


def drawn_features(varies: np.ndarray, count: int | None, rng: np.random.Generator) -> np.ndarray:
    """Which of the features that vary (d x nodes) each node may split on."""
    if count is None:
        return varies
    order = np.where(varies, rng.random(varies.shape), 2.0)
    return varies & (order.argsort(axis=0).argsort(axis=0) < count)


class Counts:
    """Right and wrong predictions by least leaf size and depth limit: true and false positives, false and true negatives."""

    def __init__(self, spec: TreeSpec):
        self.first = spec.min_leaf
        self.table = np.zeros((spec.max_leaf - spec.min_leaf + 2, spec.max_depth + 2, 4))

    def add(self, low, high, depth, leaf, positive, zeros, ones) -> None:
        """Count nodes for sizes low to high: at their depth if they were split, and at all greater depths if they are leaves."""
        values = np.where(positive[:, None], np.stack([ones, zeros, 0 * ones, 0 * ones], 1), np.stack([0 * ones, 0 * ones, ones, zeros], 1))
        after = np.where(leaf, self.table.shape[1] - 1, depth + 1)
        for row, sign in ((low - self.first, 1), (high + 1 - self.first, -1)):
            np.add.at(self.table, (row, depth), sign * values)
            np.add.at(self.table, (row, after), -sign * values)

    def total(self) -> np.ndarray:
        return self.table.cumsum(0).cumsum(1)[:-1, :-1]


def grow_node(x, y, weight, held, order, spec: TreeSpec, depth: int, place: int) -> tuple[Forest | None, np.ndarray | None]:
    """Grow the part of a tree below one node, whose rows are all here.

    ``order`` has the rows sorted by each feature. Returns the nodes, or for a tree that is
    evaluated the counts of its predictions on the ``held`` rows.
    """
    d, rng = x.shape[1], np.random.default_rng([spec.seed, place])
    counts = Counts(spec) if spec.evaluate != NOBODY else None
    ones, columns = weight * y, np.ascontiguousarray(x.T)
    lists = order[weight[order] > 0].reshape(d, -1)
    sizes, low, high = np.array([lists.shape[1]]), np.array([spec.min_leaf]), np.array([spec.max_leaf])
    depth, name, named = np.array([depth]), np.array([0]), 1
    held, held_at = np.flatnonzero(held), np.zeros(held.sum(), np.int64)
    made = []
    while len(sizes):
        k = len(sizes)
        starts = np.cumsum(sizes) - sizes
        if lists.shape[1]:
            n, n1 = (np.add.reduceat(w[lists[0]], starts) for w in (weight, ones))
        else:
            n = n1 = np.zeros(k)
        opened = (n1 > 0) & (n1 < n) & (depth < spec.max_depth) & (n >= 2 * low)
        feature, threshold, side = np.full(k, -1), np.zeros(k), np.zeros(k)
        lists = lists.compress(np.repeat(opened, sizes), axis=1)
        if opened.any():
            which = np.flatnonzero(opened)
            feature[which], threshold[which], side[which] = _best_cuts(columns, weight, ones, lists, sizes[which], n[which], n1[which], low[which], spec, rng)
        split = feature >= 0
        upto = np.where(split & (side < high), side, high).astype(np.int64)
        if counts:
            e, e1 = np.bincount(held_at, minlength=k), np.bincount(held_at, y[held], k)
            counts.add(low, upto, depth, ~split, 2 * n1 > n, e - e1, e1)
        child = np.cumsum(split) - 1
        made.append((name, feature, threshold, np.where(split, named + 2 * child, -1), n1 / np.maximum(n, 1)))
        # Larger least leaf sizes than this split allows try again on the same rows.
        again = split & (upto < high)
        seg, kept = np.repeat(np.flatnonzero(opened), sizes[opened]), np.flatnonzero(split)
        inner = lists.compress(split[seg], axis=1)
        own = child[seg[split[seg]]]
        inner, sizes_now = _divide(inner, columns, feature[kept], threshold[kept], own, sizes[kept])
        lists = np.concatenate([inner, lists.compress(again[seg], axis=1)], axis=1) if again.any() else inner
        goes = 2 * child[held_at] + (x[held, feature[held_at]] > threshold[held_at])
        repeated = 2 * len(kept) + (np.cumsum(again) - 1)[held_at]
        held_at, held = np.concatenate([goes[split[held_at]], repeated[again[held_at]]]), np.concatenate([held[split[held_at]], held[again[held_at]]])
        low, high = np.concatenate([low[kept].repeat(2), upto[again] + 1]), np.concatenate([upto[kept].repeat(2), high[again]])
        depth = np.concatenate([depth[kept].repeat(2) + 1, depth[again]])
        sizes = np.concatenate([sizes_now, sizes[again]])
        name = np.concatenate([named + np.arange(2 * len(kept)), name[again]])
        named += 2 * len(kept)
    if counts:
        return None, counts.total()
    name, feature, threshold, left, share = (np.concatenate(c) for c in zip(*made, strict=True))
    at = np.argsort(name)
    return Forest(feature[at], threshold[at], left[at], share[at], np.zeros(1, np.int64)), None


def _sums(weight: np.ndarray, rows: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The weights of the rows from each start up to its place, summed."""
    total = np.cumsum(weight.take(rows))
    return total[at] - np.where(starts > 0, total[starts - 1], 0.0)


def _best_cuts(columns, weight, ones, lists, sizes, n, n1, low, spec: TreeSpec, rng) -> tuple:
    """Feature, threshold and size of the smaller side of each node's best split; feature -1 if it has none.

    One sorted list at a time is looked at, so that its values stay in the processor's cache.
    """
    m, k, rows = lists.shape[1], len(sizes), columns.shape[1]
    starts, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes) - 1
    seg, every = np.repeat(np.arange(k), sizes), np.arange(len(lists))[:, None]
    least, most = columns[every, lists[:, starts]], columns[every, lists[:, ends]]
    allowed = drawn_features(least < most, spec.features, rng)
    # From here on there is one row for each feature that a node may split on, the first ones of all nodes in the first row.
    own = np.argsort(~allowed, axis=0, kind="stable")[: max(1, allowed.sum(axis=0).max())]
    drawn = None
    if spec.random:
        drawn = least + rng.random(least.shape) * (most - least)
        drawn = np.take_along_axis(np.where(drawn < most, drawn, least), own, 0)
    top, chosen, threshold, side = np.full(k, -np.inf), np.full(k, -1), np.zeros(k), np.zeros(k)
    flat, sorted_rows, places = columns.ravel(), lists.ravel(), np.arange(m)
    for i, feature in enumerate(own):
        # Nodes that may split on fewer features have none in the last rows.
        usable = allowed[feature, np.arange(k)]
        if not usable.any():
            continue
        if (feature == feature[0]).all():
            here = lists[feature[0]]
            values = columns[feature[0]].take(here)
        else:
            of_row = feature[seg]
            here = sorted_rows.take(of_row * m + places)
            values = flat.take(of_row * rows + here)
        cuts = np.zeros(m, bool)
        np.less(values[:-1], values[1:], out=cuts[:-1])
        cuts[ends] = False
        if drawn is not None:
            # The last value below the drawn threshold is where the node is cut.
            below = values <= drawn[i][seg]
            cuts[:-1] &= below[:-1] & ~below[1:]
        if not usable.all():
            cuts &= usable[seg]
        at = np.flatnonzero(cuts)
        node = seg[at]
        # Without drawn rows, each counts once.
        left = at + 1.0 - starts[node] if spec.bootstrap is None else _sums(weight, here, at, starts[node])
        left1 = _sums(ones, here, at, starts[node])
        fits = (left >= low[node]) & (n[node] - left >= low[node])
        at, node, left, left1 = at[fits], node[fits], left[fits], left1[fits]
        if not len(at):
            continue
        score = purity(left, left1, n[node], n1[node])
        begin = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        best = np.maximum.reduceat(score, begin)
        equal = np.flatnonzero(score == np.repeat(best, np.diff(np.r_[begin, len(node)])))
        first = equal[np.r_[True, node[equal[1:]] != node[equal[:-1]]]]
        first = first[score[first] > top[node[first]]]
        found, at, left = node[first], at[first], left[first]
        top[found], chosen[found], side[found] = score[first], feature[found], np.minimum(left, n[found] - left)
        threshold[found] = middle(values[at], values[at + 1]) if drawn is None else drawn[i][found]
    return chosen, threshold, side


def _divide(lists, columns, feature, threshold, own, sizes) -> tuple[np.ndarray, np.ndarray]:
    """Split every node's part of the sorted lists in two, each again sorted; and the sizes of both."""
    if not lists.shape[1]:
        return lists, np.zeros(0, np.int64)
    flat, offset, limit = columns.ravel(), (feature * columns.shape[1])[own], threshold[own]
    out, new = np.empty_like(lists), None
    for some, to in zip(lists, out, strict=True):
        right = flat.take(offset + some) > limit
        if new is None:
            rights = np.add.reduceat(right.astype(np.int64), np.cumsum(sizes) - sizes)
            new = np.stack([sizes - rights, rights], 1).ravel()
            # All lists have the same places for the rows of each side.
            behind = np.repeat(np.arange(len(new)) % 2 == 1, new)
            places = np.flatnonzero(~behind), np.flatnonzero(behind)
        to[places[0]], to[places[1]] = some[~right], some[right]
    return out, new


class _Top:
    """The large nodes of all trees, grown by passes over the blocks until every open node fits into a task."""

    def __init__(self, blocks, specs: list[TreeSpec], d: int, local_rows: int):
        self.blocks, self.specs, self.d, self.local_rows = blocks, list(specs), d, local_rows
        self.tree, self.depth, self.feature, self.threshold, self.left, self.share = [], [], [], [], [], []
        self.open, self.roots = [], []
        self._plant(range(len(self.specs)))
        self.edges = None

    def _plant(self, trees: Iterable[int]) -> None:
        specs = {t: self.specs[t] for t in trees}

        def sizes(block) -> np.ndarray:
            _, y, a = block
            weights = [spec.weights(a) for spec in specs.values()]
            return np.array([[(w > 0).sum(), w.sum(), w @ y] for w in weights])

        for t, (rows, n, n1) in zip(specs, self.blocks.map(sizes).treeReduce(lambda a, b: a + b), strict=True):
            self.roots.append(self._add(t, 0, rows, n, n1))

    def _add(self, tree: int, depth: int, rows: float, n: float, n1: float) -> int:
        node, spec = len(self.tree), self.specs[tree]
        self.tree.append(tree)
        self.depth.append(depth)
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.share.append(n1 / max(n, 1))
        # A small node is left to a task even if it can't be split, as all of a small tree is.
        small = rows <= self.local_rows
        self.open.append("small" if small else "large" if 0 < n1 < n and depth < spec.max_depth and n >= 2 * spec.min_leaf else "")
        return node

    def forest(self) -> Forest:
        kinds = zip((self.feature, self.threshold, self.left, self.share, self.roots), (int, float, int, float, int), strict=True)
        return Forest(*(np.array(values, kind) for values, kind in kinds))

    def _rows_of(self, nodes: Iterable[int]):
        """For a block: each node with its rows and their weights."""
        by_tree = defaultdict(list)
        for node in nodes:
            by_tree[self.tree[node]].append(node)
        specs, forest = {t: self.specs[t] for t in by_tree}, self.forest()

        def rows(block) -> Iterator[tuple]:
            x, _, a = block
            for t, own in by_tree.items():
                weight = specs[t].weights(a)
                used = np.flatnonzero(weight)
                at = forest.walk(x[used], t)
                for node in own:
                    some = used[at == node]
                    if len(some):
                        yield node, some, weight[some]

        return rows

    def grow(self) -> None:
        while large := [node for node, state in enumerate(self.open) if state == "large"]:
            found = self._drawn_splits(large) if self.specs[self.tree[large[0]]].random else self._exact_splits(large)
            for node in large:
                self.open[node] = ""
                if node not in found:
                    continue
                _, feature, threshold, left, right = found[node]
                t = self.tree[node]
                side = int(min(left[1], right[1]))
                if side < self.specs[t].max_leaf:
                    # The largest least leaf sizes need another split here: they get a tree of their own.
                    rest = replace(self.specs[t], min_leaf=side + 1)
                    self.specs[t] = replace(self.specs[t], max_leaf=side)
                    self.specs.append(rest)
                    self._plant([len(self.specs) - 1])
                self.feature[node], self.threshold[node], self.left[node] = feature, threshold, len(self.tree)
                for part in (left, right):
                    self._add(t, self.depth[node] + 1, *part)

    def _exact_splits(self, nodes: list[int]) -> dict[int, tuple]:
        """(score, feature, threshold, left, right) of the best split of each node that has one; sides are (rows, n, ones)."""
        if self.edges is None:
            self.edges = quantiles(self.blocks, self.d, INTERVALS)
        edges, d, rows_of = self.edges, self.d, self._rows_of(nodes)
        specs = {node: self.specs[self.tree[node]] for node in nodes}
        width = max(map(len, edges)) + 1

        def counted(block) -> Iterator[tuple]:
            x, y, _ = block
            for node, rows, weight in rows_of(block):
                out = np.zeros((5, d, width))
                out[3], out[4] = np.inf, -np.inf
                for j in range(d):
                    values = x[rows, j]
                    cell = np.searchsorted(edges[j], values)
                    for i, w in enumerate((None, weight, weight * y[rows])):
                        out[i, j] = np.bincount(cell, w, width)
                    np.minimum.at(out[3, j], cell, values)
                    np.maximum.at(out[4, j], cell, values)
                yield node, out

        def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.concatenate([a[:3] + b[:3], np.minimum(a[3:4], b[3:4]), np.maximum(a[4:], b[4:])])

        def judged(item: tuple) -> tuple:
            """The best split between two intervals, and the intervals that may hold a better one."""
            node, (rows, n, ones, least, most) = item
            varies = least.min(1) < most.max(1)
            allowed = drawn_features(varies[:, None], specs[node].features, np.random.default_rng([specs[node].seed, node]))[:, 0]
            best, inside = None, []
            whole = rows[0].sum(), n[0].sum(), ones[0].sum()
            for j in np.flatnonzero(allowed):
                full = np.flatnonzero(rows[j])
                sums = np.cumsum([rows[j, full], n[j, full], ones[j, full]], axis=1)
                for i in range(len(full) - 1):
                    best = _better(best, _split(j, most[j, full[i]], least[j, full[i + 1]], sums[:, i], whole, specs[node].min_leaf))
                before = sums - [rows[j, full], n[j, full], ones[j, full]]
                zeros, more, more1 = before[1] - before[2], n[j, full] - ones[j, full], ones[j, full]
                corners = [purity(zeros + a * more + before[2] + b * more1, before[2] + b * more1, whole[1], whole[2]) for a in (0, 1) for b in (0, 1)]
                bound = np.max(corners, axis=0) * (1 + 1e-12)
                inside += [(bound[i], int(j), int(c), tuple(before[:, i])) for i, c in enumerate(full) if least[j, c] < most[j, c]]
            return node, (whole, best, [own[1:] for own in inside if best is None or own[0] >= best[0]])

        coarse = self.blocks.flatMap(counted).reduceByKey(merged).map(judged).collectAsMap()
        wanted = {node: inside for node, (_, _, inside) in coarse.items() if inside}

        def looked_at(block) -> Iterator[tuple]:
            x, y, _ = block
            for node, rows, weight in rows_of(block):
                for place, (j, c, _) in enumerate(wanted.get(node, ())):
                    own = np.searchsorted(edges[j], x[rows, j]) == c
                    if own.any():
                        yield (node, place), _by_value(x[rows[own], j], np.stack([np.ones(own.sum()), weight[own], (weight * y[rows])[own]]))

        def best_inside(item: tuple) -> tuple:
            (node, place), (values, sums) = item
            j, _, before = wanted[node][place]
            sums, best = np.cumsum(sums, axis=1) + np.array(before)[:, None], None
            whole = coarse[node][0]
            score = purity(sums[1], sums[2], whole[1], whole[2])[:-1]
            score[np.minimum(sums[1], whole[1] - sums[1])[:-1] < specs[node].min_leaf] = -np.inf
            if len(score):
                i = int(score.argmax())
                best = _split(j, values[i], values[i + 1], sums[:, i], whole, specs[node].min_leaf)
            return node, best

        fine = self.blocks.flatMap(looked_at).reduceByKey(lambda a, b: _by_value(np.r_[a[0], b[0]], np.c_[a[1], b[1]])).map(best_inside).reduceByKey(_better).collectAsMap() if wanted else {}
        found = {node: _better(best, fine.get(node)) for node, (_, best, _) in coarse.items()}
        return {node: best for node, best in found.items() if best is not None}

    def _drawn_splits(self, nodes: list[int]) -> dict[int, tuple]:
        """As ``_exact_splits``, with one random threshold for each drawn feature."""
        rows_of = self._rows_of(nodes)

        def ends(block) -> Iterator[tuple]:
            for node, rows, _ in rows_of(block):
                yield node, (block[0][rows].min(0), block[0][rows].max(0))

        drawn = {}
        for node, (least, most) in self.blocks.flatMap(ends).reduceByKey(lambda a, b: (np.minimum(a[0], b[0]), np.maximum(a[1], b[1]))).collect():
            spec = self.specs[self.tree[node]]
            rng = np.random.default_rng([spec.seed, node])
            own = np.flatnonzero(drawn_features((least < most)[:, None], spec.features, rng)[:, 0])
            at = least[own] + rng.random(len(own)) * (most - least)[own]
            drawn[node] = own, np.where(at < most[own], at, least[own])

        def sides(block) -> Iterator[tuple]:
            x, y, _ = block
            for node, rows, weight in rows_of(block):
                features, at = drawn[node]
                counts = np.stack([np.ones(len(rows)), weight, weight * y[rows]])
                yield node, (counts @ (x[rows][:, features] <= at), counts.sum(1))

        def chosen(item: tuple) -> tuple:
            node, (left, whole) = item
            best = None
            for i, (j, at) in enumerate(zip(*drawn[node], strict=True)):
                best = _better(best, _split(int(j), at, np.inf, left[:, i], whole, 1, at))
            return node, best

        found = self.blocks.flatMap(sides).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).map(chosen).collectAsMap()
        return {node: best for node, best in found.items() if best is not None}


def _split(feature: int, low: float, high: float, left, whole, min_leaf: int, threshold: float | None = None) -> tuple | None:
    """A split between two values that follow each other, or None if a side is too small."""
    right = tuple(a - b for a, b in zip(whole, left, strict=True))
    if min(left[1], right[1]) < max(min_leaf, 1):
        return None
    at = float(middle(low, high)) if threshold is None else float(threshold)
    return float(purity(left[1], left[2], whole[1], whole[2])), int(feature), at, tuple(map(float, left)), right


def _better(a: tuple | None, b: tuple | None) -> tuple | None:
    """The split of the higher score; ties go to the earlier feature, then to the smaller threshold."""
    return min((s for s in (a, b) if s is not None), key=lambda s: (-s[0], s[1], s[2]), default=None)


def _by_value(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order, with the sums of their counts."""
    order = np.argsort(values, kind="stable")
    values, starts = np.unique(values[order], return_index=True)
    return values, np.add.reduceat(counts[:, order], starts, axis=1)


def quantiles(blocks, d: int, count: int) -> list[np.ndarray]:
    """About ``count`` values of each feature, evenly spread over the rows: the middle ones of evenly spaced values of each block."""

    def of(block) -> np.ndarray:
        return np.quantile(block[0], np.linspace(0, 1, count + 1), axis=0, method="lower") if len(block[0]) else np.zeros((0, d))

    found = blocks.map(of).treeReduce(lambda a, b: np.sort(np.r_[a, b], axis=0)[:: 1 if len(a) + len(b) < 64 * count else 2])
    return [np.unique(np.quantile(found[:, j], np.linspace(0, 1, count + 1)[1:-1], method="lower")) for j in range(d)]


def _finished(top: _Top, d: int):
    """(tree, node, nodes below it, counts) of every small node, each finished in one task.

    Trees that start small on the same rows are dealt to a few tasks, so that rows are sent once for many trees.
    """
    specs, forest, context = top.specs, top.forest(), top.blocks.context
    same, rest = defaultdict(list), defaultdict(list)
    for node in (n for n, state in enumerate(top.open) if state == "small"):
        t = top.tree[node]
        if top.depth[node]:
            rest[t].append(node)
        else:
            same[specs[t].group, specs[t].hold, specs[t].evaluate].append((t, node))
    deals = max(1, 3 * context.defaultParallelism // max(1, len(same)))
    tasks = [own[i::deals] for own in same.values() for i in range(min(deals, len(own)))]
    alone = {node: len(tasks) + i for i, node in enumerate(n for own in rest.values() for n in own)}
    tasks += [[(top.tree[node], node)] for node in alone]
    depths = {node: top.depth[node] for own in tasks for _, node in own}
    whole = len(tasks) - len(alone)

    def sent(block) -> Iterator[tuple]:
        x, y, a = block
        for i, own in enumerate(tasks[:whole]):
            spec = replace(specs[own[0][0]], bootstrap=None)
            some = (spec.weights(a) > 0) | spec.held(a)
            if some.any():
                yield i, (x[some], y[some], a[some])
        for t, nodes in rest.items():
            used = np.flatnonzero((specs[t].weights(a) > 0) | specs[t].held(a))
            at = forest.walk(x[used], t)
            for node in nodes:
                some = used[at == node]
                if len(some):
                    yield alone[node], (x[some], y[some], a[some])

    def grown(item: tuple) -> Iterator[tuple]:
        i, parts = item
        x, y, a = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(x.T, axis=1, kind="stable")
        for t, node in tasks[i]:
            yield t, node, *grow_node(x, y, specs[t].weights(a), specs[t].held(a), order, specs[t], depths[node], node)

    return top.blocks.flatMap(sent).groupByKey(max(1, min(len(tasks), 4 * context.defaultParallelism))).flatMap(grown)


def search(blocks, specs: list[TreeSpec], d: int, local_rows: int = LOCAL_ROWS) -> list[np.ndarray]:
    """For each spec, the counts of its predictions on the rows it is evaluated on: least leaf size x depth limit x (TP, FP, FN, TN).

    Depth limits run from 0 to ``max_depth``. A leaf predicts 1 if most of its rows are.
    """
    top = _Top(blocks, specs, d, local_rows)
    top.grow()
    own, forest, large = top.specs, top.forest(), [t for t, root in enumerate(top.roots) if top.open[root] != "small"]
    parts = _finished(top, d).map(lambda r: (r[0], r[3])).reduceByKey(lambda a, b: a + b).collectAsMap()

    def passed(block) -> Iterator[tuple]:
        """Held-out rows of each class at every large node that they pass."""
        x, y, a = block
        for t in large:
            rows = np.flatnonzero(own[t].held(a))
            at = np.full(len(rows), forest.roots[t])
            while len(rows):
                yield from ((node, np.array([(y[rows[at == node]] == c).sum() for c in (0, 1)])) for node in np.unique(at).tolist())
                inner = forest.feature[at] >= 0
                rows, at = rows[inner], at[inner]
                at = forest.left[at] + (x[rows, forest.feature[at]] > forest.threshold[at])

    seen = blocks.flatMap(passed).reduceByKey(lambda a, b: a + b).collectAsMap() if large else {}
    for t in large:
        counts = Counts(own[t])
        nodes = np.array([n for n in range(len(top.tree)) if top.tree[n] == t and top.open[n] != "small"])
        e = np.array([seen.get(n, (0, 0)) for n in nodes])
        one = np.ones(len(nodes), np.int64)
        counts.add(own[t].min_leaf * one, own[t].max_leaf * one, np.array(top.depth)[nodes], forest.feature[nodes] < 0, forest.share[nodes] > 0.5, e[:, 0], e[:, 1])
        parts[t] = parts.get(t, 0) + counts.total()
    # A tree that was divided by leaf sizes left its later parts at the end.
    out = [np.zeros((s.max_leaf - s.min_leaf + 1, s.max_depth + 1, 4)) for s in specs]
    for t, spec in enumerate(own):
        first = t if t < len(specs) else next(i for i, s in enumerate(specs) if replace(spec, min_leaf=s.min_leaf, max_leaf=s.max_leaf) == s)
        low = spec.min_leaf - specs[first].min_leaf
        out[first][low : low + spec.max_leaf - spec.min_leaf + 1] = parts[t]
    return out


@dataclass
class Trees:
    """Fitted trees: their large nodes, and the path of a table that holds the rest."""

    top: Forest
    path: str
    nodes: int

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for each finished part: the large node it stands at, and its nodes."""
        return spark.read.parquet(self.path)

    def whole(self, spark: SparkSession) -> Forest:
        """All nodes in one place, for a model of a known size."""
        top = self.top
        arrays = [[top.feature.copy()], [top.threshold.copy()], [top.left.copy()], [top.share]]
        size = len(top.feature)
        for row in self.table(spark).orderBy("node").toLocalIterator():
            part = _unpacked(row["forest"])
            # Every row goes on from the large node to the part's first node.
            arrays[0][0][row["node"]], arrays[1][0][row["node"]], arrays[2][0][row["node"]] = 0, np.inf, size
            for out, own in zip(arrays, (part.feature, part.threshold, np.where(part.left < 0, -1, part.left + size), part.share), strict=True):
                out.append(own)
            size += len(part.feature)
        return Forest(*map(np.concatenate, arrays), top.roots)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as a new folder of tables, from which ``load`` reads them."""
        self.table(spark).write.parquet(os.path.join(path, "parts"))
        top = [(_packed(self.top), [int(r) for r in self.top.roots], int(self.nodes))]
        spark.createDataFrame(top, "forest binary, roots array<long>, nodes long").coalesce(1).write.parquet(os.path.join(path, "top"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Trees":
        row = spark.read.parquet(os.path.join(path, "top")).first()
        return cls(replace(_unpacked(row["forest"]), roots=np.array(row["roots"], np.int64)), os.path.join(path, "parts"), row["nodes"])


def _packed(forest: Forest) -> bytes:
    return np.rec.fromarrays([forest.feature, forest.threshold, forest.left, forest.share], dtype="i4,f8,i4,f8").tobytes()


def _unpacked(data: bytes) -> Forest:
    nodes = np.frombuffer(data, "i4,f8,i4,f8")
    return Forest(*(nodes[f"f{i}"] for i in range(4)), np.zeros(1, np.int64))


def fit_trees(blocks, specs: list[TreeSpec], d: int, local_rows: int = LOCAL_ROWS) -> Trees:
    """Fit every tree and write the table of its nodes under the shared checkpoint folder."""
    spark = SparkSession.getActiveSession()
    top = _Top(blocks, specs, d, local_rows)
    top.grow()
    rows = _finished(top, d).map(lambda r: (int(r[1]), len(r[2].feature), _packed(r[2])))
    path = scratch_path(spark, "trees")
    spark.createDataFrame(rows, "node long, size long, forest binary").write.parquet(path)
    size = spark.read.parquet(path).agg(F.sum("size")).first()[0] or 0
    return Trees(top.forest(), path, size + len(top.tree))


def forest_probability(spark: SparkSession, forest: Forest, features: str = "features") -> Column:
    """The mean class-1 share of the leaves that a row reaches, by trees that are sent to every task."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(sent.value.probability(np.stack(x.to_numpy()).astype(float)) if len(x) else [], dtype=float)

    return probability(features)


def add_probability(df: DataFrame, model: Trees, trees: Iterable[int] | None = None, out: str = "probability", features: str = "features", key: str = "patient_no", sent_nodes: int = SENT_NODES) -> DataFrame:
    """The rows with the mean class-1 share of the leaves they reach.

    A small model is sent to every task. To a larger one the rows are sent: each goes to the
    parts of the trees that it reaches, which pass by one after the other.
    """
    spark = df.sparkSession
    ship_package(spark)
    chosen = list(range(len(model.top.roots)) if trees is None else trees)
    if model.nodes <= sent_nodes:
        return df.withColumn(out, forest_probability(spark, replace(own := model.whole(spark), roots=own.roots[chosen]), features))
    top = replace(model.top, roots=model.top.roots[chosen])

    @F.pandas_udf("array<long>")
    def reached(x: pd.Series) -> pd.Series:
        x = np.stack(x.to_numpy()).astype(float)
        return pd.Series(list(np.stack([top.walk(x, t) for t in range(len(chosen))], 1)))

    rows = df.select(key, features, F.explode(reached(features)).alias("node"))
    parts = model.table(spark).select(F.lit(None).cast(df.schema[key].dataType).alias(key), F.lit(None).cast(df.schema[features].dataType).alias(features), "node", "forest")
    stream = rows.withColumn("forest", F.lit(None).cast("binary")).unionByName(parts)
    stream = stream.repartition("node").sortWithinPartitions("node", F.col("forest").isNull())

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, part = None, None
        for batch in batches:
            for now, some in batch.groupby("node", sort=False):
                given = some["forest"].notna()
                if now != node:
                    node, part = now, _unpacked(some["forest"].iloc[0]) if given.iloc[0] else None
                some = some[~given]
                if len(some):
                    x = np.stack(some[features].to_numpy()).astype(float)
                    yield pd.DataFrame({key: some[key].astype("int64"), "_share": top.share[now] if part is None else part.share[part.walk(x)]})

    shares = stream.mapInPandas(passing, f"`{key}` long, _share double").groupBy(key).agg(F.avg("_share").alias(out))
    return df.join(shares, key)
