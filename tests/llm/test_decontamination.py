"""Benchmark passages in documents against comparing every position."""

import random
import re

import pytest

from rollcall.llm import decontamination
from rollcall.llm.decontamination import benchmark_hits, contaminated_documents, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected_hits(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(window, len(w))
        for start in range(len(w) - size + 1 if w else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == w[start:start + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} - {"None"}
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_hits_equal_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)  # also with several passes
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["an", "the", "of", "Zug", "élan", "7", "x-y", "q"], k=n))
    items = [(i, say(rng.choice([1, 3, 9, 10, 11, 25]) if i > 3 else 30)) for i in range(12)] + [(20, None), (21, " ... "), (3, "of the of the q"), (None, "an an an")]
    texts = [say(rng.randrange(60)) for _ in range(60)] + [None, "", "!!", say(5) + " " + items[0][1].upper() + "; " + say(4), items[1][1]]
    texts += [items[2][1].replace(" ", "\n-- ")] * 2
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    out = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == ["doc_id", "text", "hits"]
    for r in out.collect():
        h = r["hits"]
        assert (h["n_words"], sum(s["end"] - s["start"] for s in h["spans"]), h["items"]) == expected_hits(r["text"], items)


def test_clean_documents_stay(spark):
    bench = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "two three four five six seven eight nine ten eleven", 1), (2, "two three four five", 2), (3, None, 3)], "doc_id long, text string, n int")
    kept = without_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3}
    assert without_contaminated(docs, bench.limit(0)).count() == 3 and without_contaminated(docs.limit(0), bench).count() == 0


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(1, "A b."), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "a"), (9, "b")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    first, second = contaminated_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first["n_words"], first["n_hit"], first["n_items"], first["contaminated"]) == (2, 2, 2, True)
    import hashlib
    assert first["items_sha256"] == hashlib.sha256(b"10,9").hexdigest() and second["n_hit"] == 0 and not second["contaminated"]
