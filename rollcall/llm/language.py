"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, most frequent
first.  A document's own list is compared with each profile: every n-gram adds
the distance between its two places, or the most possible if the profile lacks it.
The language with the smallest sum wins.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.common import named, packed, unpacked

UNKNOWN = "und"
SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters within words, as numbers, and their counts.

    A word's bounds count as a space.  Each character takes 21 bits, so n-grams never collide.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.r_[SPACE, np.where(_letters()[codes], codes, SPACE), SPACE].astype(np.int64)
    codes = codes[np.r_[True, (codes[1:] != SPACE) | (codes[:-1] != SPACE)]]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.unique(np.r_[codes[codes != SPACE], pairs, triples[codes[1:-1] != SPACE]], return_counts=True)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts per language of a task's texts."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        found = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found[lang].append(ngrams(text.as_py()))
        for lang, parts in found.items():
            grams, counts = map(np.concatenate, zip(*parts, *([totals[lang]] if lang in totals else [])))
            distinct, place = np.unique(grams, return_inverse=True)
            totals[lang] = distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def language_profiles(docs: DataFrame, size: int = 400) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang`` over all texts of ``docs``; null languages are left out."""
    counts = docs.where("lang is not null").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles = defaultdict(list)
    for row in totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles[row["lang"]].append(row["gram"])
    return dict(profiles)


class Classifier:
    """Places of all profiles' n-grams, one column per language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.array(sorted({g for p in profiles.values() for g in p}), np.int64)
        self.places = np.full((len(self.grams) + 1, len(self.langs)), size, np.int64)  # the last row: in no profile
        for column, lang in enumerate(self.langs):
            self.places[np.searchsorted(self.grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        grams, counts = ngrams(text)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at[self.grams[at] != top] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < self.size, np.abs(places - np.arange(len(top))[:, None]), self.size).sum(axis=0)
        best = int(np.argmin(apart))
        return self.langs[best], 1 - float(apart[best]) / (self.size * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = 400) -> DataFrame:
    """Rows of ``docs`` with ``lang_pred`` and ``score``: 1 if the text's list is the profile, 0 if they share nothing.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if there are no profiles.  Ties go to the language that sorts first.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(profiles, size)
        for batch in batches:
            langs, scores = zip(*[classify(t.as_py()) for t in batch.column("text")]) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    work = packed(docs, text=F.col("text"))
    schema = T.StructType([work.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return unpacked(work.mapInArrow(scan, schema), docs.columns, "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_known_languages(docs: DataFrame, least: float = 0.1) -> DataFrame:
    """``docs`` without texts that have no letters or are unlike every language labelled in ``docs``.

    If no language is labelled, every text with a letter stays.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*map(named, docs.columns)).alias("doc"), "text", "lang")
    found = identify_languages(whole, profiles)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
