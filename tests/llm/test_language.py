"""Language identification by held-out accuracy on made-up languages."""

import random

from rollcall.llm.language import identify_languages, in_known_languages, language_profiles

SYLLABLES = {"aa": ["ba", "lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ver", "ß", "au"], "cc": ["да", "не", "то", "ши", "ор"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def say(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + " 12!"


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, say(rng, lang, rng.choice([1, 5, 40])), lang, "own") for i in range(300) for lang in [rng.choice(sorted(SYLLABLES))]]
    learned = language_profiles(spark.createDataFrame(rows[:200] + [(None, None, None, None), (1, None, "aa", ""), (2, "ba", None, "")], SCHEMA), 100)
    assert set(learned) == set(SYLLABLES)
    odd = [(900, None, "aa", ""), (901, "12 34 !!", "aa", ""), (902, "", None, None), (903, say(rng, "cc", 100_000), "cc", "")]
    found = identify_languages(spark.createDataFrame(rows[200:] + odd, SCHEMA), learned, 100)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r["doc_id"]: r for r in found.collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang, _ in rows[200:]) >= 99
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "cc"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_filter_keeps_known_languages(spark):
    rng = random.Random(5)
    rows = [(i, say(rng, "aa", 20), "aa", "") for i in range(30)] + [(77, "??", "aa", ""), (78, "漢字仮名 漢字", None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = in_known_languages(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(30))
    assert in_known_languages(docs.limit(0)).count() == 0


def test_no_profiles(spark):
    assert identify_languages(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), {}).first()["lang_pred"] == "und"


def test_filter_without_labels_keeps_texts_with_letters(spark):
    rows = [(1, "abc", None, ""), (2, "12 !", None, ""), (3, "漢字", None, ""), (4, None, None, "")]
    assert {r["doc_id"] for r in in_known_languages(spark.createDataFrame(rows, SCHEMA)).collect()} == {1, 3}
