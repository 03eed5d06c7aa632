"""Repeated runs of lines against a plain search."""

import random

import pytest

from rollcall.llm.lines import without_repeated_lines


def expected(docs, run):
    """docs: (id, text) in order; lines of later copies of ``run`` lines go, but for those that the first copy shares."""
    seen, out = {}, {}
    for doc, text in docs:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for start in range(len(full) - run + 1):
            window = tuple(lines[i] for i in full[start:start + run])
            first_doc, first = seen.setdefault(window, (doc, start))
            if (first_doc, first) != (doc, start):
                gone |= set(full[max(start, first + run) if first_doc == doc else start:start + run])
        out[doc] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(full), len(gone))
    return out


@pytest.mark.parametrize("run", [1, 2, 3, 5])
def test_later_copies_go(spark, run):
    rng = random.Random(run)
    lines = [f"line {i}" for i in range(12)] + ["", " "]
    docs = [(i, "\n".join(rng.choices(lines + [f"own {i}"] * 6, k=rng.randrange(1, 25)))) for i in range(50)]
    docs.append((99, docs[3][1]))
    out = without_repeated_lines(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_lines string").repartition(3), run)
    assert out.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {r[0]: tuple(r[1:]) for r in out.select("doc_id", "text", "n_lines", "n_removed").collect()} == expected(docs, run)


def test_first_copy_stays_where_copies_overlap(spark):
    texts = ["a\na\na\na", "b\nc\nb\nc\nb\nc", "a\na"]
    out = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [tuple(r) for r in out.orderBy("doc_id").collect()] == [(0, "a\na", 4, 2), (1, "b\nc", 6, 4), (2, "", 2, 2)]


def test_nulls_repeated_rows_and_empty_table(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, None), (2, "a\nb"), (3, "")]
    schema = "doc_id long, text string"
    got = sorted(without_repeated_lines(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "a\nb", 2, 0), (1, "a\nb", 2, 0), (2, "", 2, 2), (3, "", 0, 0), (None, None, 0, 0)]
    assert without_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_a_line_as_long_as_a_passage_is_a_run(spark):
    passage, short, unspaced = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49)), "漢字" * 25
    texts = [passage, f"one\n{passage}\n\ntwo", short, f"{short}\nthree", unspaced, f"four\n{unspaced}", f"{passage}\n{passage}", unspaced[1:]]
    out = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [tuple(r) for r in out.orderBy("doc_id").collect()] == [
        (0, passage, 1, 0), (1, "one\n\ntwo", 3, 1), (2, short, 1, 0), (3, f"{short}\nthree", 2, 0),
        (4, unspaced, 1, 0), (5, "four", 2, 1), (6, "", 2, 2), (7, unspaced[1:], 1, 0)]
