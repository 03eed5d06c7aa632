"""Delete repeated runs of lines by a suffix array over line ids.

Every text is a sequence of line ids.  Prefix doubling ranks its suffixes by their
first 1, 2, 4 ... lines, each round from pairs of ranks of the round before, until
the ranks cover the shortest run that counts.  Suffixes of equal rank then form an
interval with that common prefix: its first suffix stays, and the lines that the
others share with it go.  Longer runs are chains of such intervals.
A line as long as a passage counts as a run by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.common import packed, stored, unpacked

BLANK = r"^[\x09-\x0D\x20]*$"
# Characters of scripts written with spaces.  Of all others (Thai, Lao, Burmese, Khmer, kana, Han) each counts as a word.
SPACED = (r"!-\x{DFF}\x{F00}-\x{FFF}\x{10A0}-\x{177F}\x{1800}-\x{303F}\x{3100}-\x{33FF}\x{4DC0}-\x{4DFF}\x{A000}-\x{F8FF}"
          r"\x{FB00}-\x{1FFFF}\x{40000}-\x{10FFFF}\x00-\x08\x0E-\x1F")


def without_runs(text: str | None, runs: list[dict[str, int]]) -> tuple[str | None, int, int]:
    """``text`` without the ``size`` lines from ``at`` of each run, counting lines that are not blank; their number; how many went."""
    if text is None:
        return None, 0, 0
    gone = {line for run in runs for line in range(run["at"], run["at"] + run["size"])}
    kept, place = [], 0
    for line in text.split("\n"):
        blank = re.match(BLANK, line) is not None
        if blank or place not in gone:
            kept.append(line)
        place += not blank
    return "\n".join(kept), place, len(gone)


def is_passage(line: Column, words: int) -> Column:
    """Whether ``line`` has at least ``words`` words."""
    return (F.length(line) >= words) & line.rlike(rf"^(?:[\x09-\x0D\x20]*+(?:[{SPACED}]++|[^\x09-\x0D\x20{SPACED}])){{{words}}}")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``text``, ``at``, ``line``, ``passage``) that occur more than once, their id as ``rank``."""
    ranked = lines.withColumnRenamed("line", "rank")
    repeated = ranked.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    return stored(ranked.join(repeated, "rank", "left_semi").select("text", "at", "rank", "passage"), "line-ranks")


def suffix_ranks(ranked: DataFrame, run: int) -> DataFrame:
    """``text``, ``at``, ``rank``: order of each suffix of at least ``run`` lines by its first ``run`` lines.

    ``ranked`` has ``text``, ``at`` (from 0) and ``rank``, the line's id.  Suffixes
    whose start occurs once are left out as soon as that is known.
    """
    covers = 1
    while covers < run:
        step = min(covers, run - covers)  # the last two halves may overlap
        after = ranked.select("text", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
        pairs = stored(ranked.join(after, ["text", "at"]), "line-pairs")
        order = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").select("rank", "next")
        order = stored(order.orderBy("rank", "next").select("rank", "next", F.monotonically_increasing_id().alias("place")), "line-order")
        ranked = stored(pairs.join(order, ["rank", "next"]).select("text", "at", F.col("place").alias("rank")), "line-ranks")
        covers += step
    return ranked


def without_repeated_lines(docs: DataFrame, run: int = 2, words: int = 50) -> DataFrame:
    """Rows of ``docs`` with ``text`` without later copies of runs of ``run`` or more lines; adds ``n_lines`` and ``n_removed``.

    A single line of at least ``words`` words is a repeated passage, too.
    The first copy, by ``doc_id`` and place in the text, stays whole, also where a later
    one overlaps it.  Blank lines are
    kept and do not interrupt a run.  Rows with equal ``doc_id`` and text are one
    document and are treated alike.  Null texts stay null, with no lines.
    """
    key = F.struct("doc_id", F.length("text"), F.xxhash64("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(BLANK))
    sequence = docs.where("text is not null").select(key.alias("text"), F.posexplode(lines).alias("at", "line")).select(
        "text", "at", F.xxhash64("line").alias("line"), is_passage(F.col("line"), words).alias("passage")).distinct()
    repeated = repeated_lines(sequence)
    ranked = suffix_ranks(repeated.select("text", "at", "rank"), run).withColumn("size", F.lit(run))
    if run > 1:
        ranked = ranked.union(repeated.where("passage").select("text", "at", "rank", F.lit(1)))
    first = ranked.groupBy("size", "rank").agg(F.min(F.struct("text", "at")).alias("first"))
    later = ranked.join(first, ["size", "rank"]).where(F.struct("text", "at") != F.col("first"))
    # Of a copy that overlaps the first one, only the lines behind that go.
    overlap = F.when(F.col("text") == F.col("first.text"), F.greatest(F.col("first.at") + F.col("size") - F.col("at"), F.lit(0))).otherwise(0)
    later = later.select("text", (F.col("at") + overlap).alias("at"), (F.col("size") - overlap).alias("size"))
    gone = later.groupBy(F.col("text").alias("key")).agg(F.collect_list(F.struct("at", "size")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [without_runs(t.as_py(), r.as_py() or []) for t, r in zip(batch.column("text"), batch.column("runs"))]
            texts, n_lines, n_removed = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                              pa.array(n_removed, pa.int64())], ["row", "text", "n_lines", "n_removed"])

    work = packed(docs, text=F.col("text"), key=key).join(gone, "key", "left").select("row", "text", "runs")
    schema = T.StructType([work.schema["row"], *T.StructType.fromDDL("text string, n_lines long, n_removed long")])
    return unpacked(work.mapInArrow(cut, schema), docs.columns, "text", "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of runs of two or more lines or of single lines of 50 or more words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs, 2)
