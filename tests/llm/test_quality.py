"""Text quality by held-out accuracy on made-up texts, and the risk's minimum by direct search."""

import os
import random

import numpy as np
from conftest import data_dir

from rollcall.llm.quality import STATISTICS, minimum_risk, score_texts, scored_quality, statistics


def text(rng, good):
    words = ["".join(rng.choices("abdehilnorstu", k=rng.randrange(2, 9))) for _ in range(rng.choice([8, 60, 300]))]
    if not good:
        words = rng.choice([[w.upper() + "!!" for w in words], [w + "$$$" for w in words], words[:1] * len(words)])
    return " ".join(words) + "."


def test_held_out_accuracy_without_bad_labels(spark):
    rng = random.Random(3)
    truth = [rng.random() < 0.7 for _ in range(900)]
    docs = spark.createDataFrame([(i, text(rng, good), "x") for i, good in enumerate(truth)], "doc_id long, text string, score string")
    labels = [(i, int(good)) for i, good in enumerate(truth[:300])]
    got = {r["doc_id"]: r for r in score_texts(docs, spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, quality int"), least=0.5).collect()}
    assert sum(got[i]["predicted"] == truth[i] for i in range(300, 900)) >= 590


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word " * 100_000), (4, "word " * 100_000), (None, "Some text."), (5, "퟿ 漢字 !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(5, 1), (5, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        got = score_texts(docs, known).collect()
        assert len(got) == 7 and all(0 <= r["score"] <= 1 for r in got)
    assert {r["score"] for r in got} == {0.5}
    assert score_texts(docs.limit(0), labels).count() == 0


def test_statistics_are_shares():
    assert statistics(None) == statistics(" \t") == [0.0] * (len(STATISTICS) - 1) + [1.0]
    found = dict(zip(STATISTICS, statistics("AB cd## cd## 12")))
    assert found == {"upper_case": 2 / 6, "digits": 2 / 12, "symbols": 4 / 12, "commonest_symbol": 4 / 12, "other_than_letters": 0.5, "repeated_words": 0.25,
                     "commonest_word": 0.25, "words_without_letters": 0.25, "words_with_symbols": 0.5, "empty": 0}


def test_minimum_of_the_non_negative_risk():
    rng = np.random.default_rng(2)
    for share in (0.3, 0.9):
        everything, good = (np.c_[np.ones(n), rng.normal(size=(n, 3))] for n in (40, 12))

        def risk(w):
            bad = ((1 + everything @ w) ** 2).mean() - share * ((1 + good @ w) ** 2).mean()
            return share * ((1 - good @ w) ** 2).mean() + max(0, bad)

        found = minimum_risk(everything.T @ everything, good.T @ good, share, ridge=1e-9)
        assert all(risk(found) <= risk(found + step) + 1e-6 for step in rng.normal(scale=0.05, size=(500, 4)))


def test_query_columns_and_held_out_accuracy(spark):
    root = data_dir("sf0.01")
    found = scored_quality(spark, root)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    assert found.count() == spark.read.parquet(os.path.join(root, "documents.parquet")).count()
    both = found.join(spark.read.parquet(os.path.join(root, "labels.parquet")), "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in both) >= 0.95 * len(both)
