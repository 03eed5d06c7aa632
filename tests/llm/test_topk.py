"""Exact top-k against scoring all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import topk
from rollcall.llm.topk import Bounds, top_matches


def expected(rows, k, every):
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in good if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("components", [1 << 20, 40])
def test_against_all_pairs(spark, monkeypatch, components):
    monkeypatch.setattr(topk, "PASS_COMPONENTS", components)  # also with several blocks of queries
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, rows[5][1]) for i in range(12)]  # ties
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan] * 9), (2030, [math.inf] * 9), (None, [1.0] * 9), (2040, []), (2050, [3.0]), (2060, [1e9] * 9)]
    rows.append(rows[20])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = sorted(map(tuple, top_matches(df, F.col("vec_id") % 10 == 0, 5).collect()))
    assert got == expected(rows, 5, 10)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 131072)]
    assert top_matches(df.limit(0), F.col("vec_id") == 0, 5).count() == 0
    assert top_matches(df.limit(1), F.col("vec_id") >= 0, 5).count() == 0


def test_most_pairs_of_clustered_vectors_are_ruled_out():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 100, (20, 64))
    vectors = (centres[rng.integers(0, 20, 4000)] + rng.normal(0, 10, (4000, 64))).astype(np.int64)
    queries = vectors[::20]
    scores = queries @ vectors.T
    least = np.sort(scores, axis=1)[:, -6].astype(float)
    bounds, scored = Bounds(queries), 0
    statistics = bounds.statistics(vectors)
    assert sorted(np.concatenate(bounds.groups)) == list(range(len(queries)))
    for group in bounds.groups:
        places = bounds.possible(group, least, statistics)
        assert set(np.nonzero((scores[group] >= least[group, None]).any(axis=0))[0]) <= set(places)
        scored += len(group) * len(places)
    assert scored < 0.2 * scores.size
