"""Trees against a brute-force search of all thresholds, with nodes finished in one task and by passes over all rows."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from wardline.ml import trees

DEPTH, LEAVES = 6, 12


@pytest.fixture(scope="module")
def sample():
    """Continuous, tied and 0/1 features, of which two matter, and three folds."""
    rng = np.random.default_rng(1)
    n = 400
    x = np.c_[rng.normal(size=n), rng.integers(0, 4, n), rng.normal(size=n).round(1), rng.random(n) < 0.3].astype(float)
    y = (x[:, 0] + x[:, 2] + rng.normal(size=n) > 0.5).astype(int)
    return x, y, rng.integers(0, 3, n)


def _table(spark, x, y, fold):
    rows = [(i, r.tolist(), int(t), [int(f), i]) for i, (r, t, f) in enumerate(zip(x, y, fold, strict=True))]
    return spark.createDataFrame(rows, "patient_no long, features array<double>, target int, assign array<long>")


@pytest.fixture(scope="module")
def table(spark, sample):
    return _table(spark, *sample)


@pytest.fixture(scope="module")
def blocks(table):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "ROWS_PER_BLOCK", 100)
        return trees.cache_blocks(table, 4, 2)


def _brute(x, y, least, depth):
    """The tree as nested tuples (share, feature, threshold, left, right)."""
    n, ones = len(y), y.sum()
    best = None
    for j in range(x.shape[1]) if depth and 0 < ones < n else ():
        values = np.unique(x[:, j])
        for a, b in zip(values[:-1], values[1:], strict=True):
            left = x[:, j] <= a
            if min(left.sum(), n - left.sum()) >= least:
                impurity = sum(2 * y[s].sum() * (1 - y[s].mean()) for s in (left, ~left))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, j, (a + b) / 2, left
    if best is None:
        return (ones / n,)
    _, j, at, left = best
    return ones / n, j, at, _brute(x[left], y[left], least, depth - 1), _brute(x[~left], y[~left], least, depth - 1)


def _shares(tree, x, depth):
    out = []
    for row in x:
        node, left = tree, depth
        while len(node) > 1 and left:
            node, left = node[3 if row[node[1]] <= node[2] else 4], left - 1
        out.append(node[0])
    return np.array(out)


@pytest.mark.parametrize("local_rows", [100_000, 60])
def test_a_search_counts_what_every_single_tree_predicts(sample, blocks, local_rows):
    x, y, fold = sample
    specs = [trees.TreeSpec(hold=f, evaluate=f, max_leaf=LEAVES, max_depth=DEPTH) for f in (0, 1)]
    for f, counts in enumerate(trees.search(blocks, specs, 4, local_rows)):
        held, truth = fold == f, y[fold == f] == 1
        for least in (1, 2, 5, LEAVES):
            tree = _brute(x[~held], y[~held], least, DEPTH)
            for depth in range(DEPTH + 1):
                said = _shares(tree, x[held], depth) > 0.5
                want = [(said & truth).sum(), (said & ~truth).sum(), (~said & truth).sum(), (~said & ~truth).sum()]
                assert counts[least - 1, depth].tolist() == want, (f, least, depth)


@pytest.mark.parametrize("local_rows", [100_000, 60])
@pytest.mark.parametrize("least", [1, 4])
def test_a_fitted_tree_scores_alike_sent_or_as_a_table(sample, table, blocks, local_rows, least):
    x, y, _ = sample
    model = trees.fit_trees(blocks, [trees.TreeSpec(min_leaf=least, max_leaf=least)], 4, local_rows)
    want = _shares(_brute(x, y, least, 99), x, 99)
    for sent_nodes in (trees.SENT_NODES, 0):
        scored = trees.add_probability(table, model, sent_nodes=sent_nodes)
        assert np.allclose([r.probability for r in scored.orderBy("patient_no").collect()], want)


@pytest.mark.parametrize("local_rows", [100_000, 60])
@pytest.mark.parametrize("spec", [trees.TreeSpec(features=2, random=True), trees.TreeSpec(features=2, bootstrap=1)])
def test_forests_are_grown_until_pure_and_differ(sample, table, blocks, local_rows, spec):
    x, y, _ = sample
    model = trees.fit_trees(blocks, [replace(spec, seed=i) for i in range(12)], 4, local_rows)
    whole = model.whole(table.sparkSession)
    leaves = [whole.share[whole.walk(x, t)] for t in range(12)]
    # A row that a tree was fitted on ends in a pure leaf of its own label.
    for t, share in enumerate(leaves):
        fitted = replace(spec, seed=t).weights(np.c_[np.zeros(len(x), np.int64), np.arange(len(x))]) > 0
        assert np.array_equal(share[fitted], y[fitted])
    if spec.bootstrap:
        assert not np.array_equal(leaves[0], leaves[1])
        assert ((np.mean(leaves, axis=0) > 0.5) == y).mean() > 0.9


def test_random_trees_learn_what_no_single_split_shows(spark):
    rng = np.random.default_rng(4)
    x = rng.random((600, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    blocks = trees.cache_blocks(_table(spark, x[:450], y[:450], 0 * y[:450]), 2, 2)
    model = trees.fit_trees(blocks, [trees.TreeSpec(random=True, features=1, seed=t) for t in range(20)], 2)
    assert ((model.whole(spark).probability(x[450:]) > 0.5) == y[450:]).mean() > 0.9


def test_held_out_rows_change_no_tree(spark, sample):
    x, y, fold = sample
    moved = np.where(fold[:, None] == 1, x * 100 + 7, x)
    specs = [trees.TreeSpec(hold=1, evaluate=2, max_leaf=3, max_depth=4)]
    first, second = (trees.search(trees.cache_blocks(_table(spark, v, y, fold), 4, 2), specs, 4, 60)[0] for v in (x, moved))
    assert np.array_equal(first, second)


def test_a_search_needs_little_memory_beside_its_rows():
    """Features are looked at one by one, so that many of them don't take room for all at once."""
    rng = np.random.default_rng(2)
    n, d = 20_000, 40
    x, y = rng.normal(size=(n, d)), rng.integers(0, 2, n)
    order, spec = np.argsort(x.T, axis=1, kind="stable"), trees.TreeSpec(max_depth=2)
    tracemalloc.start()
    trees.grow_node(x, y, np.ones(n), np.zeros(n, bool), order, spec, 0, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * x.nbytes
