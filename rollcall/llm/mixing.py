"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source, the targets give each source a repetition rate, and
a document is emitted ``floor(rate)`` times plus once more with a probability
equal to the fraction, drawn from a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import named, packed, stored, uniform, unpacked, word_count


def source_sizes(docs: DataFrame, source: str = "source", size: Column | None = None) -> DataFrame:
    """``source``, ``source_size``: the summed size of each source (null is a source), by default in words."""
    size = word_count(F.col("text")) if size is None else size
    return docs.groupBy(named(source).alias("source")).agg(F.sum(size).alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn.

    ``sizes`` has one row per source, so one task can number them.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))


def repetition_rates(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` and ``rate`` to one row per source with ``source_size`` and ``weight``.

    The sources share the whole size by weight.  No target exceeds ``max_repeats``
    times its source; what is over goes to the others by weight, until none is above.
    That is one fill level for all: sources that it would overfill stop at their limit.
    Sorted by the level at which they are full, the level follows from running sums.
    A source of size 0 gets target and rate 0.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(every)["level"])
        .withColumn("target", F.least(F.col("limit"), F.col("level") * F.col("weight")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("source", "source_size", "weight", "target", "rate")
    )


def with_copies(docs: DataFrame, rates: DataFrame, source: str = "source", identity: Sequence[str] = ("doc_id", "text"),
                seed: int = 17) -> DataFrame:
    """Every document once, with ``copies``, and ``source_size`` and ``target`` of its source.

    The draw hashes the ``identity`` columns, so equal rows share it.  ``rates``
    is written first: the optimizer then knows its size and broadcasts it only
    when small; otherwise adaptive execution splits the hot sources.
    """
    rates = stored(rates, "mixing-rates").withColumnRenamed("source", "rated")
    work = packed(docs, source=named(source), draw=uniform(F.lit(seed), *map(named, identity)))
    work = work.join(rates, F.col("source").eqNullSafe(F.col("rated")), "left")
    whole = F.floor("rate")
    work = work.withColumn("copies", (whole + (F.col("draw") < F.col("rate") - whole).cast("long")).cast("int"))
    return unpacked(work, docs.columns, "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as its source's rate asks for.

    An empty table stays empty; a null text has size 0 and is repeated like its source.
    """
    rates = repetition_rates(cycled_weights(source_sizes(docs), weights), max_repeats)
    counted = with_copies(docs.select(F.struct(*map(named, docs.columns)).alias("doc"), "doc_id", "text", "source"), rates)
    repeated = counted.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document: weights 5, 2, 1 in turn, three repeats at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", "text").alias("key")), "document-sizes")
    rates = repetition_rates(cycled_weights(source_sizes(sized, size=F.col("size")), (5, 2, 1)), 3.0)
    counted = with_copies(sized, rates, identity=("key",))
    return counted.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
