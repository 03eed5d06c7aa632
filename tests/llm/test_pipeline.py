"""The whole pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choices(["ba", "lo", "mi", "ta", "re"], k=3)) for _ in range(n))
    passage = say(12)
    rows = [(i, say(60), "aa", f"s{i % 3}", "own") for i in range(150)]
    rows += [(200, rows[0][1], "aa", "s0", ""), (201, rows[7][1].upper(), "aa", "s1", ""), (202, say(5) + " " + passage, "aa", "s2", ""),
             (203, "?? 12", "aa", "s2", ""), (204, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "slot"]
        kept.append({r["doc_id"] for r in docs.collect()})
    clean = set(range(150))
    assert kept == [clean | {200, 201, 202}, clean | {202}, clean]
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in out} <= clean and len({(r["shard"], r["slot"]) for r in out}) == len(out) > 75
