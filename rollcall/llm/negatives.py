"""Hard negatives for training embeddings: vectors of another label that are nearly as close as the positives.

All vectors hang in a tree in which every node has some split points, and a vector
belongs to the nearest.  For each split point and each of its sibling's subtrees the tree
knows the range of distances between them.  What an anchor looks for has scores within
a window, so it lies between two distances from the anchor.  Where a range doesn't meet
that ring, seen from the split point, the whole subtree is passed over.  The rest is
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.common import best_matches, stored, vector_rows

SAMPLE = 4096  # vectors that split points are chosen from
SPLITS = 8
DEPTH = 3
PASS_COMPONENTS = 1 << 20  # of the anchors that one pass over the vectors holds in memory
CANDIDATES = 2048
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with one more component that brings each to length ``reach``.

    Between vectors of one length, a higher inner product means a shorter distance.
    """
    vectors = vectors.astype(np.float64)
    return np.concatenate([vectors, np.sqrt(np.maximum(0, reach**2 - (vectors**2).sum(axis=1)))[:, None]], axis=1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(0, squares))


@dataclass
class Tree:
    """Split points of all nodes in one matrix, and which of them are a node's."""

    reach: float
    points: np.ndarray
    nodes: list[slice] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)  # per node: the child's number, or -1 - leaf
    leaves: int = 0
    nearest: np.ndarray | None = None  # by leaf and split point: range of distances, or all if they are of no node above it
    farthest: np.ndarray | None = None

    def descend(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's leaf, and its distances to all split points of the nodes above it; others are NaN."""
        leaf = np.full(len(lifted), -1)
        seen = np.full((len(lifted), len(self.points)), np.nan)
        todo = [(0, np.arange(len(lifted)))]
        while todo:
            node, rows = todo.pop()
            apart = _distances(lifted[rows], self.points[self.nodes[node]])
            seen[rows, self.nodes[node]] = apart
            closest = apart.argmin(axis=1)
            for place, child in enumerate(self.children[node]):
                part = rows[closest == place]
                if child < 0:
                    leaf[part] = -1 - child
                elif len(part):
                    todo.append((child, part))
        return leaf, seen

    def meets(self, leaf: int, to_points: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which anchors may find a vector of ``leaf`` between their distances ``inner`` and ``outer``."""
        used = np.isfinite(self.farthest[leaf])
        nearest, farthest, to_points = self.nearest[leaf, used], self.farthest[leaf, used], to_points[:, used]
        slack = 1e-6 * self.reach
        least = np.maximum(to_points - farthest, nearest - to_points)
        return ((least <= outer[:, None] + slack) & (to_points + farthest >= inner[:, None] - slack)).all(axis=1)


def _grow(sample: np.ndarray, reach: float) -> Tree:
    """A tree whose split points lie far apart in ``sample``, which is not empty."""
    tree = Tree(reach, np.empty((0, sample.shape[1])))

    def split(members: np.ndarray, depth: int) -> int:
        chosen = [0]
        apart = _distances(members, members[:1])[:, 0]
        while len(chosen) < SPLITS and apart.max() > 0:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _distances(members, members[chosen[-1:]])[:, 0])
        node, start = len(tree.nodes), len(tree.points)
        tree.points = np.concatenate([tree.points, members[chosen]])
        tree.nodes.append(slice(start, start + len(chosen)))
        tree.children.append([])
        closest = _distances(members, members[chosen]).argmin(axis=1)
        for place in range(len(chosen)):
            part = members[closest == place]
            if depth < DEPTH and len(part) > SPLITS * SPLITS:
                child = split(part, depth + 1)
            else:
                tree.leaves += 1
                child = -tree.leaves
            tree.children[node].append(child)
        return node

    split(sample, 1)
    return tree


def _hang(tree: Tree):
    """Give vectors their leaf."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = tree.descend(_lifted(vector_rows(batch.column(2), tree.points.shape[1] - 1), tree.reach))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], ["vec_id", "label", "parts", "leaf"])

    return scan


def _measure(tree: Tree):
    """Ranges of distances between a task's vectors, by leaf, and the split points above them."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = np.full((tree.leaves, len(tree.points)), np.inf)
        farthest = np.full((tree.leaves, len(tree.points)), -np.inf)
        for batch in batches:
            leaf, apart = tree.descend(_lifted(vector_rows(batch.column(0), tree.points.shape[1] - 1), tree.reach))
            np.fmin.at(nearest, leaf, apart)
            np.fmax.at(farthest, leaf, apart)
        leaf, point = np.nonzero(np.isfinite(nearest))
        yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(point), pa.array(nearest[leaf, point]), pa.array(farthest[leaf, point])],
                                         ["leaf", "point", "nearest", "farthest"])

    return scan


@dataclass
class Anchors:
    """Anchors of one pass, with the windows of scores in which each looks for its ``k`` highest."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray  # by anchor and window
    highest: np.ndarray
    same_label: bool
    k: int


def _search(tree: Tree, anchors: Anchors):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = anchors.vectors.astype(np.float64)
        squares = (vectors**2).sum(axis=1) + tree.reach**2
        to_points = np.sqrt(np.maximum(0, squares[:, None] - 2 * vectors @ tree.points[:, :-1].T))
        windows = anchors.lowest.shape[1]
        lowest = anchors.lowest.copy()  # rises as matches are found
        best = (np.empty(0, np.int64),) * 3

        def ring(scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, squares - 2 * scores.astype(np.float64)))

        for batch in batches:
            leaves = batch.column(3).to_numpy()
            borders = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1], True][:len(leaves) + 1]) if len(leaves) else []
            for start, end in ((at, min(at + CANDIDATES, b)) for a, b in zip(borders, borders[1:]) for at in range(a, b, CANDIDATES)):
                open_ = lowest <= anchors.highest
                inner = ring(np.where(open_, anchors.highest, LOWEST).max(axis=1))
                outer = ring(np.where(open_, lowest, HIGHEST).min(axis=1))
                asking = np.flatnonzero(open_.any(axis=1) & tree.meets(leaves[start], to_points, inner, outer))
                if not len(asking):
                    continue
                ids, labels = (batch.column(i).slice(start, end - start).to_numpy() for i in (0, 1))
                found = vector_rows(batch.column(2).slice(start, end - start), vectors.shape[1])
                exact = np.float64 if tree.reach**2 < 2**53 else np.int64  # products of doubles are exact up to there
                scores = (anchors.vectors[asking].astype(exact) @ found.astype(exact).T).astype(np.int64)
                fits = ((anchors.labels[asking, None] == labels) == anchors.same_label) & (anchors.ids[asking, None] != ids)
                hits = [best]
                for window in range(windows):
                    inside = fits & (scores >= lowest[asking, window, None]) & (scores <= anchors.highest[asking, window, None])
                    if len(ids) > anchors.k:
                        inside &= scores >= np.partition(np.where(inside, scores, LOWEST), -anchors.k, axis=1)[:, -anchors.k, None]
                    row, candidate = np.nonzero(inside)
                    hits.append((asking[row] * windows + window, ids[candidate], scores[row, candidate]))
                best = best_matches(hits, anchors.k)
                full = np.flatnonzero(np.bincount(best[0], minlength=lowest.size) == anchors.k)
                least = np.full(lowest.size, HIGHEST)
                np.minimum.at(least, best[0], best[2])
                lowest.flat[full] = np.maximum(lowest.flat[full], least[full])
        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[best[0] // windows]), pa.array(best[0] % windows), pa.array(best[1]), pa.array(best[2])],
                                         ["anchor_id", "window", "vec_id", "score"])

    return scan


def _matches(rows: DataFrame, tree: Tree, anchors: Anchors) -> DataFrame:
    """``anchor_id``, ``window``, ``rank``, ``vec_id``, ``score``."""
    found = rows.mapInArrow(_search(tree, anchors), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest vectors of other labels that aren't too close.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Closeness is the inner product of
    components floor(scale * x); ties go to the smaller id.  An anchor's positives are the
    closest vectors of its label.  A negative's score lies within ``percent`` of the
    positive's.  If there are fewer than asked for, all are returned.

    Rows with a null id or label, a null vector, or a null or non-finite component take no
    part; missing last components count as 0.  Rows of an anchor's own id are never its
    matches; otherwise rows of equal id count each.  Anchors are taken in blocks of bounded
    size, each of which passes over the vectors where they lie.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(vectors.where(good & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), parts.alias("parts"), is_anchor.alias("is_anchor")), "labelled-vectors")
    square = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, reach, asked = rows.agg(F.max(F.size("parts")), F.max(square), F.count_if("is_anchor")).first()
    empty = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not width or not asked:
        return empty
    # A vector longer than the rest of its leaf by rounding alone must still get a real last component.
    reach = max(float(np.sqrt(reach)) * (1 + 1e-12), 1.0)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("parts").toArrow().combine_chunks().column(0).combine_chunks()
    tree = _grow(_lifted(vector_rows(sample, width), reach), reach)

    hung = rows.select("vec_id", "label", "parts").mapInArrow(_hang(tree), "vec_id long, label long, parts array<long>, leaf int")
    # By ranges, so that a leaf of many vectors is shared among tasks.
    hung = stored(hung.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf"), "tree")
    ranges = hung.select("parts").mapInArrow(_measure(tree), "leaf long, point long, nearest double, farthest double")
    tree.nearest, tree.farthest = (np.full((tree.leaves, len(tree.points)), np.inf) for _ in range(2))
    for leaf, point, nearest, farthest in ranges.groupBy("leaf", "point").agg(F.min("nearest"), F.max("farthest")).collect():  # as many as the tree's
        tree.nearest[leaf, point], tree.farthest[leaf, point] = nearest, farthest

    blocks = -(-asked * width // PASS_COMPONENTS)
    results = []
    for block in range(blocks):
        part = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
        queries = vector_rows(part.column("parts").combine_chunks(), width)
        anywhere = np.full((len(ids), 1), LOWEST // 2), np.full((len(ids), 1), HIGHEST // 2)
        close = stored(_matches(hung, tree, Anchors(ids, labels, queries, *anywhere, True, positives)), "positives")
        known = close.select("anchor_id", "rank", "score").toArrow()
        lowest, highest = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)  # nothing is inside
        order = np.argsort(ids, kind="stable")
        at = order[np.searchsorted(ids[order], known.column("anchor_id").to_numpy())], known.column("rank").to_numpy() - 1
        scores = known.column("score").to_numpy()
        lowest[at], highest[at] = -(-percent[0] * scores // 100), percent[1] * scores // 100
        far = _matches(hung, tree, Anchors(ids, labels, queries, lowest, highest, False, negatives))
        near = close.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(stored(near.join(far, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    found = empty
    for result in results:
        found = found.union(result)
    return found
