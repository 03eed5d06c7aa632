"""Uniform shuffle into shards of exact size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.llm.sharding import communication_matrix, hypergeometric, shard_documents


def test_hypergeometric_inverts_the_exact_distribution(spark):
    from math import comb

    total, marked, drawn = 40, 15, 12
    n = 4000
    got = Counter(r[0] for r in spark.range(n).select(hypergeometric(
        (F.col("id") + 0.5) / n, F.lit(total).cast("long"), F.lit(marked).cast("long"), F.lit(drawn).cast("long"))).collect())
    for k in range(drawn + 1):
        share = comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)
        assert abs(got[k] / n - share) <= 2 / n


def test_matrix_has_exact_row_and_column_sums(spark):
    sizes = {i: (i * 37) % 101 for i in range(23)}
    parts = spark.createDataFrame([(i, n) for i, n in sizes.items()], "part int, rows long")
    rows = {r["part"]: r["quotas"] for r in communication_matrix(parts, 7, 3).collect()}
    assert {i: sum(q) for i, q in rows.items()} == sizes
    columns = [sum(q[j] for q in rows.values()) for j in range(7)]
    assert max(columns) - min(columns) <= 1 and all(x >= 0 for q in rows.values() for x in q)


@pytest.mark.parametrize("sizes", [(58_700, 1_300), (1_300, 58_700), (990_000, 10_000), (500_000, 499_999, 300)])
def test_small_partition_beside_a_large_one_is_spread_evenly(spark, sizes):
    parts = spark.createDataFrame(list(enumerate(sizes)), "part int, rows long")
    for row in communication_matrix(parts, 24, 29).collect():
        fair = sizes[row["part"]] / 24
        assert sum(row["quotas"]) == sizes[row["part"]] and all(abs(q - fair) < 6 * fair**0.5 for q in row["quotas"])


@pytest.mark.parametrize("rows,parts", [(0, 2), (1, 1), (5, 3), (1000, 7)])
def test_every_row_gets_one_slot(spark, rows, parts):
    docs = spark.range(rows).select(F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("doc_id"), F.lit("kept").alias("block"),
                                    F.lit(None).cast("string").alias("text"), F.lit("old").alias("slot")).repartition(parts)
    out = shard_documents(docs, 4)
    assert out.columns == ["doc_id", "block", "text", "shard", "slot"]
    got = out.collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r["doc_id"] for r in docs.collect())
    counts = Counter(r["shard"] for r in got)
    assert not got or max(counts.values()) - min(counts.get(s, 0) for s in range(4)) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))


def test_neighbours_are_spread_evenly(spark):
    got = shard_documents(spark.range(8000).coalesce(2), 4, seed=5).where("id < 2000").groupBy("shard").count().collect()
    assert all(abs(r["count"] - 500) < 100 for r in got) and len(got) == 4
