"""Text quality, learned from texts known to be good and from all texts, most of unknown quality.

Positive-unlabelled learning: the risk of calling a bad text good can't be measured
without bad examples, but it is that risk over all texts less what good ones cause.
In truth this difference is never negative, so the fit doesn't count it below 0 either,
which keeps it from chasing noise.  With squared loss the whole risk follows from sums
over the corpus: one pass gathers them, and the minimum is exact.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.common import stored

# What a text's statistics hold: shares from 0 to 1 of its letters, visible characters or words.
STATISTICS = ("upper_case", "digits", "symbols", "commonest_symbol", "other_than_letters", "repeated_words", "commonest_word",
              "words_without_letters", "words_with_symbols", "empty")
# Each share counts as it is and, cut off at 1, multiplied: of some kinds little already tells much.
SLOPES = (1.0, 8.0)
WIDTH = 1 + len(STATISTICS) * len(SLOPES)

SPACE, LETTER, UPPER, DIGIT, MARK, SYMBOL = range(6)


@cache
def _kinds() -> np.ndarray:
    """Kind of every character: MARK is punctuation of ordinary prose, SYMBOL all other signs."""
    kinds = {"Z": SPACE, "C": SPACE, "L": LETTER, "M": LETTER, "N": DIGIT, "P": SYMBOL, "S": SYMBOL}
    table = np.fromiter((kinds[unicodedata.category(chr(c))[0]] for c in range(sys.maxunicode + 1)), np.int8, sys.maxunicode + 1)
    table[[c for c in range(sys.maxunicode + 1) if chr(c).isupper()]] = UPPER
    table[[ord(c) for c in ".,;:?'\"-()"]] = MARK
    return table


def statistics(text: str | None) -> list[float]:
    """``STATISTICS`` of a whole text; null, and text without visible characters, is empty."""
    words = (text or "").split()
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    inked = kinds != SPACE
    if not words or not inked.any():
        return [0.0] * (len(STATISTICS) - 1) + [1.0]
    count = np.bincount(kinds, minlength=6)
    letters, visible = int(count[LETTER] + count[UPPER]), int(inked.sum())
    signs = codes[kinds == SYMBOL]
    commonest = int(np.unique(signs, return_counts=True)[1].max(initial=0))
    starts = np.flatnonzero(inked & np.r_[True, ~inked[:-1]])  # of runs of visible characters
    lettered = np.logical_or.reduceat((kinds == LETTER) | (kinds == UPPER), starts)
    signed = np.logical_or.reduceat(kinds == SYMBOL, starts)
    times = Counter(words)
    return [float(x) for x in (
        count[UPPER] / max(letters, 1), count[DIGIT] / visible, count[SYMBOL] / visible, commonest / visible, 1 - letters / visible,
        1 - len(times) / len(words), (max(times.values()) - 1) / len(words), 1 - lettered.mean(), signed.mean(), 0)]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(text: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_py()) for t in text], pa.list_(pa.float64()))


def _inputs(shares: np.ndarray) -> np.ndarray:
    """One row of ``WIDTH`` numbers per text: 1, then its shares at every slope."""
    return np.concatenate([np.ones((len(shares), 1)), *[np.minimum(1, shares * slope) for slope in SLOPES]], axis=1)


def _products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of a task's inputs, over all texts and over the good ones; the first is their number."""
    totals = np.zeros((2, WIDTH * WIDTH))
    for batch in batches:
        if batch.num_rows:
            inputs = _inputs(batch.column(0).flatten().to_numpy().reshape(-1, len(STATISTICS)))
            for total, part in zip(totals, (inputs, inputs[batch.column(1).to_numpy(zero_copy_only=False)])):
                total += (part.T @ part).ravel()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH * WIDTH)), *map(pa.array, totals)], ["place", "over_all", "over_good"])


def minimum_risk(over_all: np.ndarray, over_good: np.ndarray, share: float, ridge: float = 1e-4) -> np.ndarray:
    """Weights of the least non-negative risk, from sums of products over all texts and over good ones.

    ``share`` is the part of all texts that is good.  A risk with a part that counts
    only while positive has its minimum where that part is weighted by some factor from
    0 to 1: 1 if the part stays positive, else the factor that brings it to 0.
    """
    everything, good = over_all / over_all[0, 0], over_good / over_good[0, 0] * share
    bad = everything - good  # what bad texts contribute, as far as can be told

    def fit(factor: float) -> np.ndarray:
        return np.linalg.solve(good + factor * bad + ridge * np.eye(len(good)), good[0] - factor * bad[0])

    def bad_risk(weights: np.ndarray) -> float:
        return float(bad[0, 0] + 2 * bad[0] @ weights + weights @ bad @ weights)

    least, most = 0.0, 1.0
    if bad_risk(fit(1.0)) >= 0:
        return fit(1.0)
    for _ in range(40):
        middle = (least + most) / 2
        least, most = (middle, most) if bad_risk(fit(middle)) > 0 else (least, middle)
    return fit(least)


def learn_quality(texts: DataFrame, good: Column, share: float) -> list[float]:
    """Weights that tell good texts from the rest, for ``quality_score``.

    ``texts`` has ``statistics``; ``good`` marks texts known to be good, null meaning
    unknown; ``share`` is the estimated part of all texts that is good.  Without any
    known good text there is nothing to learn, and every text will score ``share``.
    """
    sums = texts.select("statistics", F.coalesce(good, F.lit(False)).alias("good")).mapInArrow(
        _products, "place long, over_all double, over_good double")
    rows = sums.groupBy("place").agg(F.sum("over_all"), F.sum("over_good")).orderBy("place").collect()  # WIDTH * WIDTH rows at most
    if not rows or not rows[0][2]:
        return [2 * share - 1] + [0.0] * (WIDTH - 1)
    over_all, over_good = (np.array([row[i] for row in rows]).reshape(WIDTH, WIDTH) for i in (1, 2))
    return minimum_risk(over_all, over_good, share).tolist()


def quality_score(weights: list[float]) -> Column:
    """The chance that a text with ``statistics`` is good, from 0 to 1."""
    rest = iter(weights[1:])
    total = F.lit(weights[0])
    for slope in SLOPES:
        for i in range(len(STATISTICS)):
            total = total + F.lit(next(rest)) * F.least(F.lit(1.0), F.get("statistics", F.lit(i)) * slope)
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (total + 1) / 2)), 9)


def score_texts(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row of ``docs``, learned from ``labels`` (``doc_id``, ``quality``).

    Labels of 1 are the known good texts.  All labels together give the share of good
    texts, as (ones + 1) / (labels + 2), so that few or no labels do no harm; null labels
    don't count, and of several labels of a text the best does.  Null texts are
    empty.  Repeated rows are scored each.
    """
    # The statistics are small, so the join moves no text.
    texts = stored(docs.select("doc_id", text_statistics("text").alias("statistics")), "text-statistics")
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality is not null and doc_id is not null")
    ones, count = known.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    weights = learn_quality(texts.join(known, "doc_id", "left"), F.col("quality") == 1, (ones + 1) / (count + 2))
    return texts.select("doc_id", quality_score(weights).alias("score")).withColumn("predicted", (F.col("score") >= least).cast("int"))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of a fixed fifth of the documents are held out for tests."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
