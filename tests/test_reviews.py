"""Enrollment changes between two runs, against both runs computed apart."""

import pytest
from pyspark.sql import functions as F

from compare import TABLES, duck
from conftest import data_dir
from rollcall.plans.reference import OWN_ENROLLMENTS, reference_sql
from rollcall.plans.reviews import enrollment_diff, late_lines_report, upload_user_check
from rollcall.plans.roster import Roster
from rollcall.session import shuffle_partitions, written
from rollcall.sources.landing import Sources

DEFINITIONS = reference_sql()["section_grade"].rsplit("SELECT district_code, section AS", 1)[0]
KEY = ["district_code", "class_id", "user_id", "role", "school_id"]


def enrollments(root, cutoff):
    """What a run that sees only lines exported before ``cutoff`` enrolls."""
    con = duck(root)
    for table in set(TABLES) - {"districts", "extract_files", "staff_roster"}:
        con.execute(f"CREATE TABLE seen AS SELECT * FROM {table} WHERE extracted_at < TIMESTAMPTZ '{cutoff}'")
        con.execute(f"DROP VIEW {table}")
        con.execute(f"ALTER TABLE seen RENAME TO {table}")
    return set(con.execute(f"{DEFINITIONS} SELECT {', '.join(KEY)} FROM ({OWN_ENROLLMENTS})").fetchall())


@pytest.mark.parametrize("cutoff", ["2026-01-01T00:00:00Z", "2000-01-01T00:00:00Z"])
def test_changes_turn_the_earlier_run_into_the_later(spark, cutoff):
    root = data_dir("odd")
    before, after = enrollments(root, cutoff), enrollments(root, "9999-01-01T00:00:00Z")
    changes = enrollment_diff(spark, root, cutoff).collect()
    rows = {change: [tuple(r[c] for c in KEY) for r in changes if r["change"] == change] for change in ("added", "removed")}
    assert sorted(map(str, rows["added"])) == sorted(map(str, after - before))
    assert sorted(map(str, rows["removed"])) == sorted(map(str, before - after))
    old, new = {r[:2] for r in before}, {r[:2] for r in after}
    for r in changes:
        assert r["class_change"] == ("new" if r[:2] not in old else "gone" if r[:2] not in new else "kept")


def parts(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_enrollments_stay_in_small_parts(spark):
    """A task sorts a part of the enrollments, so Spark must not merge parts that look small when compressed."""
    rows = spark.range(1000).select(
        F.lit("D1").alias("district_code"), F.col("id").cast("string").alias("class_id"), F.lit("1").alias("user_id"), F.lit("student").alias("role"),
        F.lit("7").alias("school_id"), F.col("id").alias("line_id"), F.lit(0).alias("_branch"))
    union = Roster(spark, Sources(districts=None, tables={}))._enrollment_union([rows, rows])
    assert union.count() == 1000 and parts(union) == shuffle_partitions(spark) > 1


def test_more_lines_make_more_parts_of_enrollments(spark, monkeypatch):
    """What a task sorts must not grow with the schedule."""
    monkeypatch.setattr("rollcall.plans.roster.PART_LINES", 100)
    r = Roster.open(spark, data_dir("sf0.001"))
    assert parts(r.subject_enrollments) > 2 * shuffle_partitions(spark)


@pytest.mark.parametrize("query, table", [(late_lines_report, "lines"), (enrollment_diff, "enrollment-runs"), (upload_user_check, None)])
def test_reviews_group_small_parts(spark, monkeypatch, query, table):
    """Lines, users and the enrollments of both runs are grouped in as many parts as a shuffle has."""
    found = {}

    def count_and_write(self, df, purpose):
        if purpose == table:
            found[purpose] = parts(df)
        return written(df, purpose)

    monkeypatch.setattr(Roster, "written", count_and_write)
    result = query(spark, data_dir("sf0.001"))
    assert (found[table] if table else parts(result)) == shuffle_partitions(spark) > 1
