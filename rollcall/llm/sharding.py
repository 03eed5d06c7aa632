"""Uniform shuffle into shards of exact size by a hypergeometric communication matrix.

How many rows each input partition sends to each shard is drawn first, with the
law that a uniform shuffle would give.  Every partition then deals its rows in a
random order by those counts, and every shard orders what it got at random again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import packed, stored, uniform, unpacked

# Rows that one task orders at a time within a shard.
BLOCK_ROWS = 4096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` rows are among ``drawn`` out of ``total``, by inversion of uniform ``u``.

    Probabilities follow each other by a ratio, so a walk over the likely range
    (12 standard deviations either way) sums them, and a second walk finds ``u``.
    """
    n, m, d = (c.cast("double") for c in (total, marked, drawn))
    mean = F.when(n > 0, d * m / n).otherwise(0.0)
    some = F.greatest(n, F.lit(1.0))
    reach = F.ceil(12 * F.sqrt(F.greatest(mean * (1 - m / some) * (1 - d / some), F.lit(0.0)))) + 12
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean) - reach).cast("long")
    high = F.least(drawn, marked, F.floor(mean) + reach).cast("long")

    def weight_after(k: Column, weight: Column) -> Column:
        return weight * (m - k) * (d - k) / ((k + 1) * (n - m - d + k + 1))

    def walk(bounds: Column) -> Column:
        first = bounds["low"]
        steps = F.when(bounds["high"] > first, F.sequence(first, bounds["high"] - 1)).otherwise(F.array().cast("array<long>"))
        one = F.lit(1.0)

        def add(state: Column, k: Column) -> Column:
            return _let(weight_after(k, state["weight"]), lambda w: F.struct(w.alias("weight"), (state["sum"] + w).alias("sum")))

        def seek(state: Column, k: Column) -> Column:
            return _let(weight_after(k, state["weight"]), lambda w: F.struct(
                w.alias("weight"), (state["sum"] + w).alias("sum"), state["aim"].alias("aim"),
                (state["found"] + (state["sum"] < state["aim"]).cast("long")).alias("found")))

        whole = F.aggregate(steps, F.struct(one.alias("weight"), one.alias("sum")), add)["sum"]
        start = F.struct(one.alias("weight"), one.alias("sum"), (u * whole).alias("aim"), first.alias("found"))
        return F.aggregate(steps, start, seek)["found"]

    return _let(F.struct(low.alias("low"), high.alias("high")), walk)


def _split(quotas: Column, drawn: Column, salt: Column, seed: int) -> Column:
    """How many of each shard's ``quotas`` fall among ``drawn`` of their rows: one draw per shard, each from what is left."""
    start = F.struct(drawn.alias("open"), F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q).alias("rest"),
                     F.array().cast("array<long>").alias("got"))

    def deal(state: Column, quota: Column) -> Column:
        u = uniform(F.lit(seed), salt, F.size(state["got"]))
        return _let(hypergeometric(u, state["rest"], quota, state["open"]), lambda x: F.struct(
            (state["open"] - x).alias("open"), (state["rest"] - quota).alias("rest"),
            F.array_append(state["got"], x).alias("got")))

    return F.aggregate(quotas, start, deal)["got"]


def communication_matrix(parts: DataFrame, shards: int, seed: int) -> DataFrame:
    """``part``, ``quotas``: how many rows each partition sends to each shard.

    ``parts`` has ``part`` and its number of ``rows``.  The partitions are halved
    again and again; each time the shards' quotas are split between the halves.
    Row sums are the partitions' sizes, column sums differ by one at most.
    """
    whole = F.aggregate(F.col("parts"), F.lit(0).cast("long"), lambda a, p: a + p["rows"])
    nodes = parts.agg(F.sort_array(F.collect_list(F.struct("part", "rows"))).alias("parts")).select(
        "parts", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                             lambda j: F.floor(whole / shards) + (j < whole % shards).cast("long")).alias("quotas"))
    for level in range(math.ceil(math.log2(max(parts.count(), 1)))):
        half = F.ceil(F.size("parts") / 2).cast("int")
        nodes = nodes.select("parts", "quotas", F.slice("parts", F.lit(1), half).alias("left"),
                             F.slice("parts", half + 1, F.size("parts")).alias("right"))
        drawn = F.aggregate("left", F.lit(0).cast("long"), lambda a, p: a + p["rows"])
        nodes = nodes.withColumn("got", _split(F.col("quotas"), drawn, F.col("left")[0]["part"], seed + level))
        other = F.zip_with("quotas", "got", lambda q, g: q - g)
        halves = F.array(F.struct(F.col("left").alias("parts"), F.col("got").alias("quotas")),
                         F.struct(F.col("right").alias("parts"), other.alias("quotas")))
        nodes = nodes.select(F.explode(F.filter(halves, lambda h: F.size(h["parts"]) > 0)).alias("node")).select("node.*")
        if level == 8:
            nodes = nodes.repartition(F.col("parts")[0]["part"])
    return nodes.where(F.size("parts") > 0).select(F.col("parts")[0]["part"].alias("part"), "quotas")


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 29) -> DataFrame:
    """Rows of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Every order of the rows is equally likely; shard sizes differ by one at most.
    Rows are treated alike whatever they hold: nulls, repeated rows and long texts
    each take one slot.  Columns named ``shard`` or ``slot`` are replaced.

    The rows are written once with their partition and two random keys, which fixes
    both for retried tasks.  The cuts between shards are found from the keys alone,
    so whole rows are exchanged only once, to blocks of each shard that one task orders.
    """
    place = F.monotonically_increasing_id()  # the hash of one long is one-to-one, so keys never tie
    rows = stored(packed(docs, part=F.spark_partition_id(), deal=F.xxhash64(F.lit(seed), place),
                         order=F.xxhash64(F.lit(seed + 1), place)), "shard-rows")
    parts = stored(rows.groupBy("part").agg(F.count("*").alias("rows")), "shard-parts")
    matrix = stored(communication_matrix(parts, shards, seed), "shard-matrix").withColumn(
        "cuts", F.transform(F.sequence(F.lit(1), F.lit(shards)),
                            lambda j: F.aggregate(F.slice("quotas", F.lit(1), j), F.lit(0).cast("long"), lambda a, q: a + q)))

    dealt = rows.select("part", "deal", F.row_number().over(Window.partitionBy("part").orderBy("deal")).cast("long").alias("rank"))
    lasts = dealt.join(matrix, "part").where(F.array_contains("cuts", F.col("rank"))).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "deal"))).alias("deals"), F.first("cuts").alias("cuts"))
    borders = stored(lasts.select("part", F.transform("cuts", lambda c: F.try_element_at("deals", c)).alias("borders")), "shard-borders")

    count = parts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(count / shards / BLOCK_ROWS))
    placed = rows.join(borders, "part").withColumn(
        "shard", F.size(F.filter("borders", lambda b: b.isNull() | (b < F.col("deal"))))).withColumn(
        "block", F.floor(F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53)) * blocks))
    starts = placed.groupBy("shard", "block").agg(F.count("*").alias("rows")).select(
        "shard", "block", F.coalesce(F.sum("rows").over(
            Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("order")
    ordered = placed.select("row", "shard", "block", F.row_number().over(inside).alias("rank")).join(stored(starts, "shard-starts"), ["shard", "block"])
    return unpacked(ordered.withColumn("slot", F.col("start") + F.col("rank") - 1), docs.columns, "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document over 24 shards whose row counts differ by one at most."""
    text = F.col("text")
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
