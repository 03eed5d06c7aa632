"""Exact top-k inner products, with most candidates ruled out by statistics of vector segments.

Cut into segments, two vectors have at most the inner product that their segment
means and deviations allow.  Few long segments are tried first, then shorter ones;
exact products are computed only for candidates that could still reach the top k of a
group of similar queries.  The more vectors form clusters, the fewer those are; where they
point in all directions alike, no bound rules out much and nearly all pairs are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import best_matches, stored, vector_rows

# Components of all queries that one pass holds in memory.
PASS_COMPONENTS = 1 << 20
PIECES = (1, 4)  # into how many pieces each segment is cut, coarse to fine
DIRECTIONS = 8  # leading components whose signs group the queries
GROUP = 256  # queries that candidates are ruled out for at a time
CANDIDATES = 2048


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``parts``: floor(scale * x) of each component.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out; rows of equal id count once, the smallest vector.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & good).groupBy("vec_id").agg(F.min(parts).alias("parts"))


def segment_statistics(vectors: np.ndarray, pieces: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products bound inner products from above.

    Segments double in length and are cut into ``pieces`` each, since leading components vary most.
    """
    width = vectors.shape[1]
    ends = [0, *(1 << i for i in range(width.bit_length()) if 1 << i < width), width]
    edges = sorted({start + (end - start) * i // pieces for start, end in zip(ends, ends[1:]) for i in range(pieces + 1)})
    out = []
    for start, end in zip(edges, edges[1:]):
        part = vectors[:, start:end]
        mean = part.mean(axis=1, keepdims=True)
        out += [mean[:, 0] * np.sqrt(end - start), np.sqrt(((part - mean) ** 2).sum(axis=1))]
    return np.stack(out, axis=1) if out else np.zeros((len(vectors), 1))


class Bounds:
    """Upper bounds of the inner products of ``queries``, taken in groups that point in similar directions.

    Vectors are first turned so that the queries vary most along the leading components.
    """

    def __init__(self, queries: np.ndarray):
        values = queries.astype(np.float64)
        self.axes = np.linalg.eigh(values.T @ values)[1][:, ::-1]
        turned = values @ self.axes
        self.levels = [segment_statistics(turned, pieces) for pieces in PIECES]
        self.longest = float(np.sqrt((values**2).sum(axis=1)).max(initial=0))
        signs = (turned[:, :DIRECTIONS] > 0) @ (1 << np.arange(min(DIRECTIONS, queries.shape[1])))
        order = np.argsort(signs, kind="stable")
        cuts = np.flatnonzero(np.diff(signs[order])) + 1
        self.groups = [g[i:i + GROUP] for g in np.split(order, cuts) for i in range(0, len(g), GROUP)]

    def statistics(self, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """What ``possible`` needs to know of candidates: their segments, and how far rounding may put a bound off."""
        values = vectors.astype(np.float64)
        turned = values @ self.axes
        return [segment_statistics(turned, pieces) for pieces in PIECES], 1 + 1e-9 * self.longest * np.sqrt((values**2).sum(axis=1))

    def possible(self, group: np.ndarray, least: np.ndarray, statistics: tuple[list[np.ndarray], np.ndarray]) -> np.ndarray:
        """Places of the candidates that may reach ``least`` of any query of ``group``."""
        levels, slack = statistics
        places = np.arange(len(slack))
        for known, segments in zip(self.levels, levels):
            bound = known[group] @ segments[places].T + slack[places]
            places = places[(bound >= least[group, None]).any(axis=0)]
        return places


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(queries)
        reach = float(np.abs(queries).max(initial=0)) * max(queries.shape[1], 1)
        least = np.full(len(queries), -np.inf)  # what a candidate must reach to be among the k best of a query
        best = (np.empty(0, np.int64),) * 3
        for batch in batches:
            all_ids, all_vectors = batch.column(0).to_numpy(), vector_rows(batch.column(1), queries.shape[1])
            for start in range(0, len(all_ids), CANDIDATES):
                some_ids, some = all_ids[start:start + CANDIDATES], all_vectors[start:start + CANDIDATES]
                statistics, found = bounds.statistics(some), [best]
                small = reach * float(np.abs(some).max(initial=0)) < 2**53  # then products of doubles are exact
                kind = np.float64 if small else np.int64
                for group in bounds.groups:
                    places = bounds.possible(group, least, statistics)
                    if not len(places):
                        continue
                    ids = some_ids[places]
                    scores = (queries[group].astype(kind) @ some[places].astype(kind).T).astype(np.int64)
                    other = query_ids[group, None] != ids
                    floor = least[group]
                    if len(ids) > k + 1:  # one may be the query itself
                        floor = np.maximum(floor, np.partition(np.where(other, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k])
                    query, candidate = np.nonzero(other & (scores >= floor[:, None]))
                    found.append((group[query], ids[candidate], scores[query, candidate]))
                best = best_matches(found, k)
                full = np.bincount(best[0], minlength=len(queries)) == k
                last = np.full(len(queries), np.inf)
                np.minimum.at(last, best[0], best[2])
                least = np.where(full, last, -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

    return scan


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k highest inner products of each query with all other vectors.

    Scores are exact on components floor(scale * x); ties go to the smaller id.
    Missing last components count as 0.  Queries are taken in blocks of bounded
    size; every block passes over all vectors, which stay where they are, and each
    task returns k rows a query at most.
    """
    rows = stored(quantized(vectors, scale), "vectors")
    asked = rows.where(is_query)
    count, width = asked.agg(F.count("*"), F.lit(0)).first()[0], rows.agg(F.coalesce(F.max(F.size("parts")), F.lit(0))).first()[0]
    blocks = max(1, -(-count * max(width, 1) // PASS_COMPONENTS))
    passes = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = part.column("vec_id").to_numpy()
        if len(ids):
            queries = vector_rows(part.column("parts").combine_chunks(), width)
            found = rows.mapInArrow(_search(ids, queries, k), "query_id long, vec_id long, score long")
            passes.append(stored(found, "matches") if blocks > 1 else found)
    found = passes[0] if passes else rows.limit(0).selectExpr("vec_id query_id", "vec_id", "vec_id score")
    for more in passes[1:]:
        found = found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every vector whose id is divisible by 50, among all others."""
    return top_matches(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
