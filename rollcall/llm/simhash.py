"""Near-duplicates by SimHash, found at the codewords of a covering code.

Comparing all fingerprints is quadratic.  Instead every fingerprint is sent to a
few anchor points, and only fingerprints that meet at an anchor are compared.
The anchors are the codewords of nine [7,4] Hamming codes side by side plus one
free bit: every 64-bit point lies within 9 bits of one.  Two fingerprints at most
``bits`` apart have a point between them, at most half of ``bits`` (rounded up)
from either.  So each fingerprint goes to the nearest anchor of every point that
close to it, which lies within 9 bits plus that half, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import named, stored, whole_groups

# Groups of at most this many fingerprints at an anchor are compared pair by pair.
SMALL_GROUP = 64
# Links that a task joins to stars at a time, which bounds its memory.
STAR_BLOCK = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: bit i is 1 if over half the shingle hashes have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both treat ASCII alone
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``print``: the fingerprint of every text as a signed long; 0 for a null or wordless text."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(named(id_col), named(text_col)).mapInArrow(scan, f"doc_id {kind}, print long")


def nearest_codeword(points: np.ndarray) -> np.ndarray:
    """The anchor nearest to each 64-bit point: in every 7 bits, the XOR of the set positions tells the bit to flip."""
    block = np.arange(128, dtype=np.uint64)
    wrong = np.zeros(128, np.uint64)
    for position in range(7):
        wrong ^= np.where(block >> np.uint64(position) & np.uint64(1), np.uint64(position + 1), np.uint64(0))
    decoded = np.where(wrong > 0, block ^ (np.uint64(1) << np.maximum(wrong, np.uint64(1)) - np.uint64(1)), block)
    anchors = points & np.uint64(1 << 63)
    for shift in map(np.uint64, range(0, 63, 7)):
        anchors |= decoded[points >> shift & np.uint64(127)] << shift
    return anchors


def _to_anchors(bits: int):
    reach = (bits + 1) // 2
    masks = np.array([sum(1 << b for b in flips) for n in range(reach + 1) for flips in combinations(range(64), n)], np.uint64)
    rows = max(1, (1 << 20) // len(masks))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(prints), rows):
                some = prints[start:start + rows]
                anchors = np.sort(nearest_codeword(some[:, None] ^ masks), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                sent = np.broadcast_to(some[:, None], anchors.shape)[new]
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), pa.array(sent.view(np.int64))], ["anchor", "print"])

    return scan


def _tree(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``: each is reached once, so they are fewer than the prints."""
    left, front = prints, []
    while len(left):
        if not front:
            front, left = [left[0]], left[1:]
        one = front.pop()
        near = np.bitwise_count(left ^ one) <= bits
        if near.any():
            yield np.full(near.sum(), one), left[near]
            front.extend(left[near])
            left = left[~near]


def _links(anchors: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of the same anchor; rows are sorted by anchor."""
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    sizes = np.diff(np.r_[starts, len(anchors)])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        yield from _tree(prints[start:start + size], bits)
    ends = np.repeat(starts + sizes, sizes)
    first = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    for lag in range(1, SMALL_GROUP):
        first = first[first + lag < ends[first]]
        near = first[np.bitwise_count(prints[first] ^ prints[first + lag]) <= bits]
        if len(near):
            yield prints[near], prints[near + lag]


def _compare(bits: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            for a, b in _links(group["anchor"].to_numpy(), group["print"].to_numpy().view(np.uint64), bits):
                a, b = a.view(np.int64), b.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["node", "to"])

    return scan


def stars(node: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the given ones connect: from every node to the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([node, to]), return_inverse=True)
    one, other = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[one], root[other])
        lower = root.copy()
        np.minimum.at(lower, root[one], least)
        np.minimum.at(lower, root[other], least)
        lower = lower[lower]
        if (lower == root).all():
            hung = root < np.arange(len(nodes))
            return nodes[hung], nodes[root[hung]]
        root = lower


def _to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task, block by block, by the stars they form."""
    def joined() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        return pa.RecordBatch.from_arrays([*map(pa.array, stars(table["node"].to_numpy(), table["to"].to_numpy()))], ["node", "to"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= STAR_BLOCK:
            yield joined()
            waiting = []
    if waiting:
        yield joined()


def linked_prints(prints: DataFrame, bits: int) -> DataFrame:
    """``node``, ``to``: links between distinct ``print`` values, enough to connect all that are at most ``bits`` apart.

    A link may repeat.
    """
    sent = prints.select("print").mapInArrow(_to_anchors(bits), "anchor long, print long")
    met = sent.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(_compare(bits), "node long, to long")


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node that each linked node reaches; roots themselves are left out.

    Large-star and small-star steps in turn hang every node on a smaller one until
    only stars are left.  Before each round every task joins the links it holds to
    stars, which saves rounds.  Each round is written, so a lost executor costs one
    round at most, and links never pass through the driver.
    """
    links = stored(links.select("node", "to").mapInArrow(_to_stars, "node long, to long"), "links")
    while not _are_stars(links):
        near = links.mapInArrow(_to_stars, "node long, to long")
        both = near.select(F.explode(F.array(F.struct("node", "to"), F.struct(F.col("to").alias("node"), F.col("node").alias("to"))))).select("col.*")
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("root").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("root"))
        small = large.join(least, "node").where("to > root").select(F.col("to").alias("node"), F.col("root").alias("to"))
        links = stored(small.union(least.select("node", F.col("root").alias("to"))).distinct(), "links")
    return links.withColumnRenamed("to", "root")


def _are_stars(links: DataFrame) -> bool:
    """True if every node has one link and none leads to another node."""
    ends = links.select(F.explode(F.array(F.struct("node", F.lit(1).alias("out")), F.struct(F.col("to").alias("node"), F.lit(0).alias("out"))))).select("col.*")
    counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return counts.where("out > least").isEmpty()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``print``, ``component_id``: one row per row of ``docs``.

    Texts whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the row's own included.
    Equal texts share a fingerprint, so copies are compared once.  Wordless and null
    texts have fingerprint 0 and are linked like any other.  A null id gets the
    smallest id of its component, null if there is none.
    """
    found = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = found.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_prints(prints, bits))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(rooted.join(least, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest ``doc_id``; rows without an id stay."""
    later = near_duplicates(docs, shingle, bits).where("doc_id > component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*map(named, docs.columns))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, 2 bits."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), 3, 2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
