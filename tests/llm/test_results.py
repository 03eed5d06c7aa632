"""Results of the corpus queries over whole tables, column by column, against plain computations."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import xxhash

from conftest import data_dir
from rollcall.llm import language, mixing, pages, quality, sharding, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    if not os.path.isdir(data_dir(request.param)):
        pytest.skip(f"no {request.param} data")
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, root):
    return {r["doc_id"]: r for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}


def by_document(df, docs):
    rows = df.collect()
    assert len(rows) == len(docs)
    found = {r["doc_id"]: r for r in rows}
    assert set(found) == set(docs)
    return found


def remainder(doc, of):
    return zlib.crc32(str(doc).encode()) % of


def expected_targets(sizes):
    """Words wanted of each source: all words shared by weight, at most 3 times a source's own."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        shared = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3 * sizes[s] if s in full else rest * w / shared for s, w in weights.items()}
        above = {s for s in targets if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mixed_documents(spark, root, docs):
    found = by_document(mixing.mixed_documents(spark, root), docs)
    sizes, taken, spread = Counter(), Counter(), Counter()
    for doc, row in docs.items():
        size = len(WORD.findall(row["text"] or ""))
        assert found[doc]["size"] == size and found[doc]["taken"] in {size * n for n in range(4)}
        sizes[row["source"]] += size
        taken[row["source"]] += found[doc]["taken"]
        spread[row["source"]] += size**2 / 4
    targets = expected_targets(sizes)
    for doc, row in docs.items():
        assert found[doc]["source_size"] == sizes[row["source"]]
        assert found[doc]["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 5 * math.sqrt(spread[source]) + 1


def test_document_languages(spark, root, docs):
    known = {r["lang"] for r in docs.values()} - {None} | {"und"}
    for doc, row in by_document(language.document_languages(spark, root), docs).items():
        assert row["held_out"] == (remainder(doc, 4) == 2)
        assert row["lang_pred"] in known and 0 <= row["score"] <= 1
        if not any(c.isalpha() for c in docs[doc]["text"] or ""):
            assert row["lang_pred"] == "und"


def test_sharded_documents(spark, root, docs):
    found = by_document(sharding.sharded_documents(spark, root), docs)
    slots = defaultdict(list)
    for doc, row in found.items():
        data = (docs[doc]["text"] or "").encode()
        assert (row["size"], row["text_crc32"] or 0) == (len(data) + 8, zlib.crc32(data))
        assert (row["law"], row["grown_shard"]) == ("rows", None)
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[shard]) for shard in range(24)]
    assert max(counts) - min(counts) <= 1


def fingerprint(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, root, docs):
    prints = {doc: fingerprint(row["text"]) for doc, row in docs.items()}
    component = {}
    for doc in sorted(docs):  # the smallest ID of a component is met first
        if doc in component:
            continue
        component[doc], open_ = doc, [doc]
        while open_:
            one = open_.pop()
            near = [d for d in docs if d not in component and (prints[d] ^ prints[one]).bit_count() <= 2]
            component.update(dict.fromkeys(near, doc))
            open_ += near
    found = by_document(simhash.near_duplicate_documents(spark, root), docs)
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {d: (f"{prints[d]:016x}", component[d]) for d in docs}


def test_documents_without_repeated_strings(spark, root, docs):
    texts = {doc: (row["text"] or "").encode() for doc, row in docs.items()}
    times = Counter(hash(t[i:i + 200]) for t in texts.values() for i in range(len(t) - 199))
    found = by_document(substrings.documents_without_repeated_strings(spark, root), docs)
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[hash(text[i:i + 200])] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        row = found[doc]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (
            len(text), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest())


def test_page_articles(spark, root):
    table = {r["page_id"]: r["url"] for r in spark.read.parquet(os.path.join(root, "pages.parquet")).collect()}
    rows = pages.page_articles(spark, root).collect()
    assert len(rows) == len(table) and {r["page_id"]: r["url"] for r in rows} == table
    for row in rows:
        assert row["n_chars"] == len(row["text"])
        assert all(block == " ".join(block.split()) != "" for block in row["text"].split("\n")) or row["text"] == ""


def test_scored_quality(spark, root, docs):
    for doc, row in by_document(quality.scored_quality(spark, root), docs).items():
        assert row["held_out"] == (remainder(doc, 5) == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
