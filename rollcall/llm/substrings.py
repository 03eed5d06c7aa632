"""Remove every byte that lies in a repeated string of a given length.

All suffixes, cut at that length, are ordered as a radix sort does it: by one digit
at a time, most significant first, and only groups of several go on to the next.

* The first digit of a suffix is its rarest-looking piece of ``DIGIT`` bytes: the one
  with the smallest hash.  It depends on the suffix alone, and about 80 neighbouring
  suffixes share one, so one row stands for such a run of suffixes.
* The second digit is the hash of all that the run spans.  If a first digit has one
  second digit, its runs are equal throughout, and all their suffixes are repeated.
* Where a first digit has several, the suffixes of each distinct run are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.common import packed, stored, unpacked, whole_groups

DIGIT = 32
PIECE = 1 << 16  # suffixes hashed at a time
PLACE = np.uint64((1 << 17) - 1)  # low bits that hold a place in a piece

# Distinct runs of one first digit that a task compares; larger groups are compared by shuffling their suffixes.
GROUP_RUNS = 50_000

BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, base, np.uint64)])


class Hashes:
    """Polynomial hashes of any stretch of some bytes, modulo 2**64, from running sums."""

    up, down = _powers(BASE, PIECE + 4096), _powers(pow(BASE, -1, 1 << 64), PIECE + 4096)

    def __init__(self, data: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(VALUES[data] * self.up[:len(data)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def all(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def suffix_runs(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``digit``, ``span``, ``first``, ``count`` of each run of neighbouring suffixes with one first digit."""
    digit = min(DIGIT, length)
    for offset in range(0, len(data) - length + 1, PIECE):
        piece = Hashes(data[offset:offset + PIECE + length - 1])
        digits = piece.all(digit)
        least = _mixed(digits) & ~PLACE | np.arange(len(digits), dtype=np.uint64)
        width, done = length - digit + 1, 1
        while done < width:  # smallest hash of every window, by doubling
            step = min(done, width - done)
            least, done = np.minimum(least[:-step], least[step:]), done + step
        place = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[first, len(place)])
        shape = ((place[first] - first) << 20 | count).astype(np.uint64)
        span = _mixed(piece.of(first, first + count + length - 1)) + _mixed(shape)
        yield digits[place[first]].view(np.int64), span.view(np.int64), first + offset, count


def _runs(length: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = [], []
            for row, text in enumerate(batch.column("text")):
                for part in suffix_runs(_bytes(text.as_py()), length):
                    keys.append(np.full(len(part[0]), row))
                    parts.append(part)
                if parts and (row + 1 == batch.num_rows or sum(map(len, keys)) > 100_000):
                    digit, span, first, count = map(np.concatenate, zip(*parts))
                    yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(np.concatenate(keys))), pa.array(digit), pa.array(span),
                                                      pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                                                     ["key", "digit", "span", "first", "count"])
                    keys, parts = [], []

    return scan


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _cut_out(length: int):
    """The bytes that the sample of each distinct run spans."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                data = _bytes(text.as_py()).tobytes()
                rows += [{"digit": r["digit"], "span": r["span"], "n": r["n"], "large": r["large"],
                          "bytes": data[r["first"]:r["first"] + r["count"] + length - 1]} for r in runs]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("digit", pa.int64()), ("span", pa.int64()), ("n", pa.int64()), ("large", pa.bool_()), ("bytes", pa.binary())]))

    return scan


def _suffixes(runs: Iterable[bytes], length: int) -> list[np.ndarray]:
    return [Hashes(np.frombuffer(r, np.uint8)).all(length) for r in runs]


def _repeated_in_groups(length: int):
    """Which suffixes of each distinct run occur more than once among the runs of its first digit."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            hashes = _suffixes(group["bytes"].to_pylist(), length)
            sizes = np.array(list(map(len, hashes)))
            run = np.repeat(np.arange(len(sizes)), sizes)
            same = _mixed(np.concatenate(hashes)) + group["digit"].to_numpy().view(np.uint64)[run]
            _, which = np.unique(same, return_inverse=True)
            again = np.bincount(which, group["n"].to_numpy()[run])[which] > 1
            at = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            edge = np.r_[True, (run[1:] != run[:-1]) | (again[1:] != again[:-1]), True]
            start, end = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
            start, end = start[again[start]], end[again[start]]
            yield pa.RecordBatch.from_arrays([group["digit"].combine_chunks().take(pa.array(run[start])), group["span"].combine_chunks().take(pa.array(run[start])),
                                              pa.array(at[start].astype(np.int32)), pa.array((end - start + 1).astype(np.int32))], ["digit", "span", "skip", "count"])

    return scan


def _spread(length: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes in enumerate(_suffixes(batch.column("bytes").to_pylist(), length)):
                one = pa.array(np.full(len(hashes), row))
                yield pa.RecordBatch.from_arrays([batch.column(c).take(one) for c in ("digit", "span", "n")] + [
                    pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes.view(np.int64))], ["digit", "span", "n", "skip", "suffix"])

    return scan


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key``, ``first``, ``count``: starts of suffixes whose first ``length`` bytes also start elsewhere.

    ``texts`` has ``key`` and ``text``; each row is a text of its own.
    """
    runs = texts.mapInArrow(_runs(length), T.StructType([texts.schema["key"], *T.StructType.fromDDL("digit long, span long, first int, count int")]))
    digits = runs.groupBy("digit").agg(F.count("*").alias("n"), (F.min("span") == F.max("span")).alias("equal")).where("n > 1")
    runs = stored(runs.join(digits.select("digit", "equal"), "digit"), "suffix-runs")

    distinct = runs.where("not equal").groupBy("digit", "span").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "count")).alias("sample"))
    distinct = stored(distinct, "distinct-runs")
    large = distinct.groupBy("digit").agg(F.count("*").alias("runs")).select("digit", (F.col("runs") > GROUP_RUNS).alias("large"))
    samples = distinct.join(large, "digit").groupBy(F.col("sample.key").alias("key")).agg(
        F.collect_list(F.struct("digit", "span", "n", "large", "sample.first", "sample.count")).alias("runs"))
    unique_texts = texts.join(samples, "key").dropDuplicates(["key"]).select("text", "runs")
    cut = stored(unique_texts.mapInArrow(_cut_out(length), "digit long, span long, n long, large boolean, bytes binary"), "compared-runs")

    small = cut.where("not large").repartition("digit").sortWithinPartitions("digit").mapInArrow(
        _repeated_in_groups(length), "digit long, span long, skip int, count int")
    spread = cut.where("large").mapInArrow(_spread(length), "digit long, span long, n long, skip int, suffix long")
    again = spread.groupBy("digit", "suffix").agg(F.sum("n").alias("n")).where("n > 1").select("digit", "suffix")
    found = small.union(spread.join(again, ["digit", "suffix"], "left_semi").select("digit", "span", "skip", F.lit(1)))
    partly = runs.where("not equal").select("key", "digit", "span", "first").join(found, ["digit", "span"])
    return runs.where("equal").select("key", "first", "count").union(partly.select("key", F.col("first") + F.col("skip"), "count"))


def _remove(length: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = _bytes(text.as_py())
                edges = np.zeros(len(data) + 1, np.int32)
                if spans:
                    first, count = (np.array([s[c] for s in spans]) for c in ("first", "count"))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + count + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((gone & ~np.r_[False, gone[:-1]]).sum()),
                             "kept": data[~gone].tobytes()})
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rows, _CUT)], ["row", "cut"])

    return scan


_CUT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Rows of ``docs`` with ``cut``: ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the bytes left.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in
    any row or the same one; what counts is the text as given.  Every row is a text of
    its own, so repeated rows lose all that is long enough.  Null texts are empty.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    spans = repeated_spans(docs.select(key.alias("key"), "text"), length)
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("spans"))
    work = packed(docs, key=key, text=F.col("text")).join(spans, "key", "left").select("row", "text", "spans")
    schema = T.StructType([work.schema["row"], *T.StructType.fromDDL("cut struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")])
    return unpacked(work.mapInArrow(_remove(length), schema), docs.columns, "cut")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = without_repeated_strings(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), 200)
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
