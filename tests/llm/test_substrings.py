"""Removal of repeated strings against comparing every position."""

import random
from collections import Counter

import pytest

from rollcall.llm import substrings
from rollcall.llm.substrings import without_repeated_strings


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("length,most", [(40, 50_000), (70, 3), (5, 50_000)])
def test_against_every_position(spark, monkeypatch, length, most):
    monkeypatch.setattr(substrings, "GROUP_RUNS", most)  # also by shuffling suffixes
    rng = random.Random(length)
    say = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [say(n) for n in (length - 1, length, length + 1, 2 * length, 150, 300)]
    texts = [say(rng.randrange(50)) + "".join(rng.choice(shared) + say(rng.choice([0, 1, 30])) for _ in range(rng.randrange(4))) for _ in range(60)]
    for _ in range(20):  # near copies
        t = list(rng.choice(texts))
        if t:
            t[rng.randrange(len(t))] = "X"
        texts.append("".join(t))
    texts += ["a" * 300, "ab" * 90, "", None, "aa", shared[5], shared[5], texts[0]]
    rows = [(i if i % 9 else None, t, "own") for i, t in enumerate(texts)]
    out = without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, cut string").repartition(5), length)
    assert out.columns == ["doc_id", "text", "cut"]
    got = sorted((str(r["doc_id"]), r["text"] or "", *map(str, (r["cut"]["n_bytes"], r["cut"]["n_removed"], r["cut"]["n_spans"], bytes(r["cut"]["kept"])))) for r in out.collect())
    assert got == sorted((str(d), t or "", *map(str, e)) for (d, t, _), e in zip(rows, expected(texts, length)))


def test_text_longer_than_a_piece(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh", k=150_000))
    texts = [long, long[70_000:140_000] + "?" + long[:500], long[65_300:65_600]]
    out = without_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 200)
    got = {r["doc_id"]: (r["cut"]["n_removed"], r["cut"]["n_spans"], bytes(r["cut"]["kept"]).decode()) for r in out.collect()}
    assert got[1] == (70_500, 2, "?") and got[2] == (300, 1, "")
    assert got[0][:2] == (70_800, 3)
    assert got[0][2] == long[500:65_300] + long[65_600:70_000] + long[140_000:]


def test_empty_table(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
