"""Hard negatives against comparing every pair."""

import numpy as np
import pytest

from kiez.llm import negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank string, score string"


def brute_force(rows, anchors, count, percent):
    out = []
    for a, label, v, *_ in anchors:
        scores = sorted((-sum(int(x) * int(y) for x, y in zip(v, w, strict=True)), i, other) for i, other, w, *_ in rows if i != a)
        for s, positive, _ in [r for r in scores if r[2] == label][:count]:
            fit = [r for r in scores if r[2] != label and percent * -s <= 100 * -r[0] <= 100 * -s][:count]
            out += [(a, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["clusters", "noise", "large"])
def test_negatives_equal_a_full_comparison(spark, kind):
    rng = np.random.default_rng(4)
    n, width = 1500, 6
    centres = rng.integers(-200, 200, (12, width))
    values = centres[rng.integers(0, 12, n)] + rng.integers(-9, 9, (n, width)) if kind == "clusters" else rng.integers(-40, 40, (n, width))
    values = values * (3_000_001 if kind == "large" else 1)
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in v], "r", "s") for i, v in enumerate(values)]
    rows += [(n + i, i % 3, rows[0][2], "r", None) for i in range(60)]  # copies of one vector
    rows += [(n + 100, 1, [0.0] * width, "r", "s"), (n + 101, 9, rows[1][2], "r", "s")]
    odd = [(n + 200, None, rows[0][2], "r", "s"), (n + 201, 1, None, "r", "s"), (n + 202, 1, [1.0, None] * 3, "r", "s"), (n + 203, 1, [1.0], "r", "s"), (n + 204, 1, [], "r", "s"), rows[5]]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = negatives.hard_negatives(df, df.where("vec_id % 50 = 0 OR vec_id > 1598"), count=3)
    want = brute_force(rows, [r for r in rows if r[0] % 50 == 0 or r[0] > 1598], 3, 80)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_rings_pass_over_leaves_of_clustered_vectors():
    rng = np.random.default_rng(6)
    rows = (rng.integers(-200, 200, (40, 8)).repeat(50, axis=0) + rng.integers(-4, 4, (2000, 8))).astype(float)
    tree = negatives.Tree(rows, (rows**2).sum(axis=1).max())
    leaf, ranges = tree.descend(rows)
    ranges = {(node, k): (least, most) for node, k, least, most in ranges}
    anchors = rows[::100]
    scores = anchors @ rows.T
    high = np.sort(scores, axis=1)[:, -5:-4]
    visited = {(x, i) for x, who in tree.leaves(anchors, 0.95 * high, high, ranges) for i in who}
    needed = {(leaf[j], i) for i, j in zip(*np.nonzero((scores >= 0.95 * high) & (scores <= high)), strict=True)}
    assert needed <= visited and len(visited) < 0.5 * len(anchors) * len(np.unique(leaf))


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, none).count() == 0
