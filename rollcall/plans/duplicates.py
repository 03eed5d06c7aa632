"""Students who are probably registered twice."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.plans.headcounts import extract_date
from rollcall.session import shuffle_partitions, written
from rollcall.sources.landing import read_landing


def plain_name(name: str | None) -> str | None:
    """Lower case without accents, and letters and digits only."""
    return name and "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.arrow_udf(T.StringType())
def _plain_names(names: pa.Array) -> pa.Array:
    return pa.array([plain_name(n.as_py()) for n in names], pa.string())


def _pieces(max_edits: int) -> tuple[Column, Column]:
    """What a name is found by, and what it looks for: hashes of length, piece number and text.

    A name is cut into one piece more than there may be edits, so at least one piece is
    whole in every name that matches.  Some whole piece ``i`` has at most ``i`` edits before it
    and at most ``max_edits - i`` after it, which leaves few places to look for it.
    """
    count, length = max_edits + 1, F.length("name")

    def piece(of: Column, i: int, shift: int) -> Column:
        start, end = F.floor(of * i / count).cast("int"), F.floor(of * (i + 1) / count).cast("int")
        inside = (of > 0) & (start + shift >= 0) & (end + shift <= length)
        return F.when(inside, F.xxhash64(of, F.lit(i), F.substring("name", start + shift + 1, end - start)))

    found_by = [piece(length, i, 0) for i in range(count)]
    looks_for = [piece(length - less, i, shift) for less in range(count) for i in range(count)
                 for shift in range(max(-i, less - (max_edits - i)), min(i, less + max_edits - i) + 1)]
    return F.array(*found_by), F.array(*looks_for)


def similar_names(names: DataFrame, max_edits: int) -> DataFrame:
    """``born``, ``name``, ``other``, ``edits`` of different names of one birth date, each pair once or both ways."""
    found_by, looks_for = _pieces(max_edits)
    index = names.select("born", F.col("name").alias("other"), F.explode(found_by).alias("piece"))
    search = names.select("born", "name", F.explode(looks_for).alias("piece"))
    # A few bytes of names give many pieces, so their size does not tell Spark that the index is too large to broadcast.
    near = search.join(index.hint("merge"), ["born", "piece"]).where("name <> other")
    return near.select("born", "name", "other", F.levenshtein("name", "other", max_edits).alias("edits")).where("edits >= 0").distinct()


def _near_dates(known: DataFrame) -> DataFrame:
    """``name``, ``born``, ``other_born``: names with two birth dates that differ in one part or have month and day swapped."""
    year, month, day = F.year("born"), F.month("born"), F.day("born")
    alike = [(F.lit(0), month, day), (year, F.lit(0), day), (year, month, F.lit(0)), (year, F.least(month, day), F.greatest(month, day))]
    near = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), y.alias("year"), m.alias("month"), d.alias("day")) for i, (y, m, d) in enumerate(alike)]))
    # Names are shuffled once, before each gives four rows; the calendar bounds the dates of a group.
    dates = known.repartition(shuffle_partitions(known.sparkSession), "name").select("name", "born", near.alias("near")).groupBy("name", "near").agg(
        F.collect_set("born").alias("dates")).where(F.size("dates") > 1)
    return dates.select("name", "dates", F.explode("dates").alias("born")).select("name", "born", F.explode("dates").alias("other_born")).where("born < other_born")


def same_student_matches(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """Pairs of students with one birth date and nearly the same name, or one name and nearly the same birth date.

    Birth dates are near if only year, month or day differs, or if month and day are swapped.
    ``edits`` counts the changed characters of the names; it is null for different birth dates.
    """
    lines = read_landing(spark, root).table("student_demographic")
    names = F.array(F.concat("legal_first_name", "legal_surname"), F.concat("usual_first_name", "usual_surname"))
    people = lines.select(F.struct("district_code", "student_number").alias("student"), extract_date(F.col("date_of_birth")).alias("born"),
                          F.explode(names).alias("full_name")).where("full_name IS NOT NULL AND born IS NOT NULL").distinct()
    people = written(people.select("student", "born", _plain_names("full_name").alias("name")).where("name <> ''").distinct(), "names")
    known = people.groupBy("born", "name").agg(F.count("*").alias("students"))

    similar = similar_names(known, max_edits).select("born", "name", F.col("born").alias("other_born"), "other", "edits")
    equal = known.where("students > 1").select("born", "name", F.col("born").alias("other_born"), F.col("name").alias("other"), F.lit(0).alias("edits"))
    moved = _near_dates(known).select("born", "name", "other_born", F.col("name").alias("other"), F.lit(None).cast("int").alias("edits"))

    others = people.select(F.col("student").alias("other_student"), F.col("born").alias("other_born"), F.col("name").alias("other"))
    pairs = similar.union(equal).union(moved).join(people, ["born", "name"]).join(others, ["other_born", "other"]).where("student <> other_student")
    pairs = pairs.groupBy(F.least("student", "other_student").alias("a"), F.greatest("student", "other_student").alias("b")).agg(F.min("edits").alias("edits"))
    return pairs.select(F.col("a.district_code").alias("district_a"), F.col("a.student_number").alias("student_a"),
                        F.col("b.district_code").alias("district_b"), F.col("b.student_number").alias("student_b"), "edits")
