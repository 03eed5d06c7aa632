"""Mixing to target weights, against sharing out the excess step by step."""

import pytest
from pyspark.sql import functions as F

from rollcall.llm.mixing import cycled_weights, mix_sources, repetition_rates, source_sizes, with_copies

SCHEMA = "doc_id long, text string, source string, copies string"


def shared_out(sizes, weights, most):
    """Targets by the plain rule: share by weight, cap, give the excess to the others, repeat."""
    left, open_, targets = float(sum(sizes.values())), set(sizes), dict.fromkeys(sizes, 0.0)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 400, "c": 50, None: 7}, {"a": 0, "b": 5, "c": 5}, {"a": 0}, {"x": 1, "y": 1, "z": 9000, "zz": 3}])
def test_targets_equal_stepwise_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    rows = {r["source"]: r for r in repetition_rates(cycled_weights(df, (5, 2, 1)), 3.0).collect()}
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    expected = shared_out(sizes, weights, 3)
    for s in sizes:
        assert rows[s]["weight"] == weights[s]
        assert rows[s]["target"] == pytest.approx(expected[s])
        assert rows[s]["rate"] <= 3


def test_documents_are_repeated_to_their_targets(spark):
    rows = [(i, "word " * (1 + i % 5), "abc"[min(i % 10, 2)], "kept") for i in range(6000)] + [(None, None, None, None), (9999, "", "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and set(r[0] for r in mixed.select("copies").distinct().collect()) <= {"kept", "x", None}
    taken = {r["source"]: r["source_size"] for r in source_sizes(mixed).collect()}
    rates = repetition_rates(cycled_weights(source_sizes(docs), (5, 2, 1)))
    for r in rates.where("source is not null").collect():
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.1)
    counted = with_copies(docs, rates)
    whole = counted.join(rates.select(F.col("source").alias("s"), "rate"), F.col("source").eqNullSafe(F.col("s")))
    assert whole.where("copies < floor(rate) or copies > ceil(rate)").count() == 0
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, mixed.collect()))


def test_empty_table_stays_empty(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
