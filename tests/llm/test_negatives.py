"""Hard negatives against all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import negatives
from rollcall.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, anchor, positives, count):
    kept = [(i, np.floor(256 * np.array(e, np.float32).astype(float)).astype(int), label) for i, e, label, _ in rows
            if i is not None and label is not None and e is not None and all(x is not None and np.isfinite(x) for x in e)]
    width = max(len(v) for _, v, _ in kept)
    ids, labels = np.array([k[0] for k in kept]), np.array([k[2] for k in kept])
    vectors = np.stack([np.pad(v, (0, width - len(v))) for _, v, _ in kept])
    out = set()
    for a in np.flatnonzero([anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[a]]
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            near = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:count]
            out |= {tuple(map(int, (ids[a], ids[p], rank, ids[j], scores[p], scores[j]))) for rank, j in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("components", [200, 1 << 20])  # several passes, and one
def test_same_as_all_pairs(spark, monkeypatch, components):
    monkeypatch.setattr(negatives, "PASS_COMPONENTS", components)
    monkeypatch.setattr(negatives, "CANDIDATES", 50)
    rng = np.random.default_rng(components)
    centres = rng.normal(size=(12, 6))
    rows = [(i, [float(x) for x in rng.choice(centres) * rng.choice([0.2, 1, 3]) + rng.normal(scale=0.2, size=6)], int(rng.integers(4)), "x") for i in range(900)]
    rows += [(900 + i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.25], i % 3, "") for i in range(300)]  # one very common vector
    odd = [None, [None, 1.0], [float("nan")], [float("inf"), 0.0], [], [0.5], [0.0] * 6]
    rows += [(1200 + i, e, 1, "") for i, e in enumerate(odd)] + [(None, [1.0], 1, ""), (1300, [1.0], None, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 30 == 0, 3, 7)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, lambda i: i % 30 == 0, 3, 7)


def test_far_subtrees_are_passed_over():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8)) * 1000
    vectors = (centres[rng.integers(20, size=3000)] + rng.normal(scale=20, size=(3000, 8))).astype(np.int64)
    reach = float(np.sqrt((vectors**2).sum(axis=1).max())) + 1
    lifted = negatives._lifted(vectors, reach)
    tree = negatives._grow(lifted[:1000], reach)
    leaf, apart = tree.descend(lifted)
    tree.nearest, tree.farthest = np.full((tree.leaves, len(tree.points)), np.inf), np.full((tree.leaves, len(tree.points)), -np.inf)
    np.fmin.at(tree.nearest, leaf, apart)
    np.fmax.at(tree.farthest, leaf, apart)
    query = vectors[:1].astype(float)
    to_points = np.sqrt((query**2).sum() + reach**2 - 2 * query @ tree.points[:, :-1].T)
    distance = np.sqrt((query**2).sum() + reach**2 - 2 * vectors @ query[0])
    ring = np.quantile(distance, [0.1, 0.2])
    met = [bool(tree.meets(i, to_points, ring[:1], ring[1:])[0]) for i in range(tree.leaves)]
    assert all(met[i] for i in set(leaf[(distance >= ring[0]) & (distance <= ring[1])]))
    assert sum(met[i] for i in leaf) < len(leaf) / 2


def test_nothing_to_find(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], SCHEMA)
    assert hard_negatives(vectors, F.col("vec_id") == 1).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
