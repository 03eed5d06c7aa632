"""Masked pseudo-likelihood on a made-up language with word order."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.scoring import GAP, Learner, Network, _numbered, _train, _untrained, cut, train_network, with_pseudo_likelihood

CHAIN = ["the", "small", "bird", "sings", "in", "a", "green", "tree", "."]


def test_word_order_raises_the_score(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(CHAIN[(s + i) % 9] for s in [rng.randrange(9)] for i in range(n))
    docs = spark.createDataFrame([(i, say(rng.randrange(20, 200))) for i in range(1500)], "doc_id long, text string").repartition(2)
    net = train_network(docs)
    ordered = [say(60) for _ in range(20)]
    mixed = [" ".join(rng.sample(t.split(), 60)) for t in ordered]
    rows = [(i, t, "own") for i, t in enumerate(ordered + mixed + [None, "", "the", "the small " * 40_000])]
    out = with_pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string, score string"), net)
    assert out.columns == ["doc_id", "text", "n_tokens", "log_likelihood", "score"]
    got = {r["doc_id"]: r for r in out.collect()}
    assert all(got[i]["score"] > got[20 + i]["score"] + 0.5 for i in range(20))
    assert got[40]["score"] is None and got[41]["log_likelihood"] == 0 and got[42]["n_tokens"] == 1 and got[43]["n_tokens"] == 80_000


def test_score_sums_each_words_log_probability():
    net = Network.new([("a", 5), ("b", 3)], 10)
    tokens, every = net.tokens("a b zebra a"), np.arange(GAP)
    logs = [net.log_probabilities(np.repeat(net.contexts(tokens, np.array([i])), GAP, axis=0), every) for i in range(4)]
    assert all(np.exp(x).sum() == pytest.approx(1, abs=1e-3) for x in logs)
    expected = (4, pytest.approx(sum(float(x[t]) for x, t in zip(logs, tokens)), rel=1e-4))
    assert list(net.score(map(net.tokens, ["a b zebra a", None, "a b zebra a"]))) == [expected, (0, 0), expected]


def test_a_rare_word_scores_by_its_own_count(spark):
    # Made-up words, more than have numbers of their own.
    texts = [" ".join(f"w{i}" for i in range(start, 3000)) for start in (0, 1000, 1500)] * 2
    net = train_network(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    number = net.tokens("w1")[0]
    rare = [w for w in (f"w{i}" for i in range(3000)) if w not in net.words and net.tokens(w)[0] == number]
    often, seldom = max(rare, key=lambda w: int(w[1:])), "w1"
    new = next(w for w in (f"new{i}" for i in range(100_000)) if net.tokens(w)[0] == number)
    rows = spark.createDataFrame(list(enumerate([often, seldom, new])), "doc_id long, text string")
    got = [r["score"] for r in with_pseudo_likelihood(rows, net).orderBy("doc_id").collect()]
    assert got[0] - got[1] == pytest.approx(np.log(3), abs=1e-4) and got[1] - got[2] == pytest.approx(np.log(4), abs=1e-4)


def test_only_uncounted_words_are_looked_up(spark, monkeypatch):
    # Made-up words; the later ones occur more often.
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i * 100, 1000))) for i in range(10)], "doc_id long, text string")
    found = []
    for counted, looked_up in ((1 << 17, 0), (600, 400), (0, 1000 - 448)):
        monkeypatch.setattr("rollcall.llm.scoring.COUNTED", counted)
        net = _untrained(docs.select("text"))
        assert len({w for r in _numbered(docs.select("text"), net).collect() for w in r["rare"]}) == looked_up
        found.append([r["log_likelihood"] for r in with_pseudo_likelihood(docs, net).orderBy("doc_id").collect()])
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def test_texts_are_cut_together_as_each_alone():
    # Made-up texts: odd white space, letters that change their length in lower case, signs, and every character there is.
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    texts = [None, "", "a", " _a-b", "İx ΟΔΟΣ", "\x1c\x1da\x85b ", "日本語 。x😀😀 e\u0301", "..\n", every, every[::-1], "x"]
    words, starts = cut(texts)
    found = words.to_pylist()
    assert [found[a:b] for a, b in zip(starts, starts[1:])] == [re.findall(r"\w+|[^\w\s]", (t or "").lower()) for t in texts]


def test_numbers_grow_with_the_corpus(spark):
    docs = spark.range(70_000).selectExpr("id as doc_id", "concat('w', id) as text")
    assert len(train_network(docs).words) == 4 * 448


def test_every_word_is_a_target_once(monkeypatch):
    learned = []
    monkeypatch.setattr(Learner, "learn", lambda self, contexts, targets: learned.extend(targets.tolist()))
    net = Network.new([(f"w{i}", 1) for i in range(400)], 400)
    texts = [np.arange(a, b, dtype=np.uint32) for a, b in [(0, 1), (1, 8), (8, 8), (8, 400)]]
    batch = pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in texts], pa.binary())], ["numbers"])
    for turn in range(2):
        list(_train(net.words, net.parameters, 1, turn, 2)([batch]))
    assert sorted(learned) == list(range(400))


def test_a_long_repetitive_text_does_no_harm(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(CHAIN, k=200)) for _ in range(50)] + ["- " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    net = train_network(docs)
    assert np.isfinite(net.parameters).all()
    scores = [r["score"] for r in with_pseudo_likelihood(docs, net).collect()]
    assert all(-20 < s <= 0 for s in scores)


def test_steps_lower_the_loss_as_its_slope_says():
    """Slopes against differences of the loss for small changes of single parameters."""
    rng = np.random.default_rng(5)
    net = Network.new([(f"w{i}", 1) for i in range(400)], 400)
    tokens = rng.integers(0, GAP, 300)
    contexts = net.contexts(tokens, np.arange(300))
    learner, before = Learner(net), net.parameters.copy()
    learner.learn(contexts, tokens)
    slopes = learner.slopes.parameters.copy()
    for at in [*rng.choice(np.flatnonzero(np.abs(slopes) > 0.05), 30)]:
        losses = []
        for change in (0.01, -0.01):
            net.parameters[:] = before
            net.parameters[at] += change
            losses.append(-net.log_probabilities(contexts, tokens).sum())
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slopes[at], rel=0.05, abs=0.02)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_pseudo_likelihood(docs, train_network(docs)).count() == 0
