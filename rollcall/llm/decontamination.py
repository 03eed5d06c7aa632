"""Find passages of benchmark items in documents by Wu-Manber search over words.

Every run of ``window`` words of an item is a pattern; an item shorter than that
is one pattern.  For patterns of one length, a table tells how far the search may
jump after reading the last two words at a position.  Where it may not jump, the
patterns that end in those words and begin as the text does are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import named, packed, stored, unpacked

# Benchmark text that one pass searches for, about; larger benchmarks take more passes.
# The tables take some 170 times as much memory.
PASS_BYTES = 2 << 20

_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
# Lower-cases A-Z; all that is no digit, ASCII letter or part of a non-ASCII character separates words.
_FOLD = bytes(ord(chr(b).lower()) if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class PatternSet:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str | None]]):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = defaultdict(lambda: defaultdict(list))
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block:end]
                self.jump[key] = min(self.jump.get(key, length), length - end)
            self.ending[words[-self.block:]][words[:self.block]].append((words, items))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurrence, with the items that hold the pattern."""
        length, block, jump = self.length, self.block, self.jump
        free, end = length - block + 1, length
        while end <= len(text):
            last = tuple(text[end - block:end])
            step = jump.get(last, free)
            if step == 0:
                start = end - length
                for words, items in self.ending[last].get(tuple(text[start:start + block]), ()):
                    if tuple(text[start:end]) == words:
                        yield start, items
                step = 1
            end += step


def pattern_sets(items: Iterable[tuple[str | None, str | None]], window: int) -> list[PatternSet]:
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            by_length[size][tuple(words[start:start + size])].add(item)
    return [PatternSet(n, patterns) for n, patterns in sorted(by_length.items())]


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                   ("items", pa.list_(pa.string()))])


def _search(items: list[tuple[str, str | None]], window: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = pattern_sets(items, window)
        for batch in batches:
            hits = []
            for text, known in zip(batch.column("text"), batch.column("hits").to_pylist()):
                words = words_of(text.as_py())
                spans = [(s["start"], s["end"]) for s in known["spans"]] if known else []
                found = set(known["items"]) if known else set()
                for patterns in sets:
                    for start, owners in patterns.search(words):
                        spans.append((start, start + patterns.length))
                        found |= owners
                hits.append({"n_words": len(words), "spans": _merged(spans), "items": sorted(found - {None})})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(hits, _HITS)], batch.schema.names)

    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` with ``hits``: ``n_words``, ``spans`` of hit words (apart, in order) and the ``items`` found.

    Null texts have no words and items without words no patterns.  Equal item ids
    count as one item.  Passages of items without an id are hits, too, but only ids are
    listed.  The benchmark, a hand-made collection, is sent to every task in slices of
    bounded size, one pass over the documents for each.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = range(-(-size // PASS_BYTES) or 1)
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), "text", F.pmod(F.xxhash64("text"), F.lit(len(passes))).alias("slice")), "benchmark")
    empty = F.lit(None).cast("struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>")
    found = packed(docs, text=F.col("text"), hits=empty)
    for part in passes:
        found = stored(found, "benchmark-hits") if part else found
        some = [(r["item"], r["text"]) for r in items.where(F.col("slice") == part).select("item", "text").collect()]
        found = found.mapInArrow(_search(some, window), found.schema)
    return unpacked(found, docs.columns, "hits")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold any window of a benchmark item."""
    return benchmark_hits(docs.select(F.struct(*map(named, docs.columns)).alias("doc"), "text"), benchmark, window).where(
        F.size("hits.spans") == 0).select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a 10-word passage of a benchmark item, and those items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"), 10)
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("hits.n_words").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
