"""SimHash near-duplicates against comparing all pairs."""

import random

import numpy as np
import xxhash

from rollcall.llm.simhash import components, linked_prints, near_duplicates, nearest_codeword, without_near_duplicates

SCHEMA = "doc_id long, text string, print string"


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, bits):
    """prints: (id, fingerprint) pairs; all pairs are compared."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in prints:
        for b, y in prints:
            if a < b and (x ^ y).bit_count() <= bits:
                ra, rb = sorted((find(a), find(b)))
                root[rb] = ra
    return {i: find(i) for i, _ in prints}


def test_anchors_are_a_covering_code():
    points = np.random.default_rng(1).integers(0, 1 << 63, 2000, dtype=np.uint64) * np.uint64(2)
    anchors = nearest_codeword(points)
    assert np.bitwise_count(points ^ anchors).max() <= 9
    assert (nearest_codeword(anchors) == anchors).all()


def test_links_connect_all_that_are_close(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):  # chains and dense clusters
        x = rng.choice(prints[:8] + prints[-5:])
        prints.append(x ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3]))))
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = components(linked_prints(spark.createDataFrame([(p,) for p in signed], "print long"), 2))
    roots = dict(found.collect())
    got = {p: roots.get(p, p) for p in signed}
    assert got == smallest_reachable([(s, p) for s, p in zip(signed, prints)], 2)


def test_documents_against_all_pairs(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["ÄRGER", "Σ", "MIXED"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 80, 200]))) for _ in range(40)]
    for _ in range(60):
        words = rng.choice(texts[:25]).split()
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    texts += ["", None, "  \t", "one", "ONE", "a b", "x " * 70_000] + texts[:5]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["print"] % (1 << 64) for i, r in got.items()} == dict(prints)
    expected = smallest_reachable(prints, 2)
    assert {i: r["component_id"] for i, r in got.items()} == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d", ""), (None, "a b c d", ""), (7, "a b c d", ""), (7, "a b c d", ""), (None, "q r s t u v", "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "7"), ("None", "None")]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
