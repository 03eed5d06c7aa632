"""Section sizes from a schedule that arrives in parts, with repeated deliveries and a restart."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from conftest import data_dir
from rollcall.functions.text import strip
from rollcall.plans.intake import follow_schedule, schedule_intake_stream, section_sizes

COLUMNS = "line_id long, district_code string, student_id string, master_timetable_id string, extracted_at timestamp"


def test_repeated_and_late_lines_count_once(spark, tmp_out):
    # Made-up lines: line 1 comes three times, a student has two lines, two lines name no section.
    day = lambda d: datetime(2026, 1, d)
    deliveries = [
        [(1, "D1", "s1", "A", day(3)), (2, "D1", "s1", " A\t", day(5)), (3, "D1", "s2", None, day(3)), (1, "D1", "s1", "A", day(3))],
        [(1, "D1", "s1", "A", day(3)), (4, "D1", None, "A", day(1)), (3, "D1", "s2", None, day(3)), (5, "D1", "s3", "  ", day(3))],
        [(1, "D2", "s1", "a", None)],
    ]
    arrived, target = os.path.join(tmp_out, "schedule"), os.path.join(tmp_out, "intake")
    for rows in deliveries:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(arrived)
        follow_schedule(spark, arrived, target)
    follow_schedule(spark, arrived, target)
    assert {tuple(r) for r in section_sizes(spark, target).collect()} == {("D1", "A", 3, 1, day(5)), ("D2", "a", 1, 1, None)}
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{target}/quarantine").collect()) == [3, 5]


def test_lines_that_come_again_are_kept_once(spark, tmp_out):
    # Made-up lines: the second delivery repeats the first and adds a line.
    arrived, target = os.path.join(tmp_out, "schedule"), os.path.join(tmp_out, "intake")
    first = [(n, "D1", f"s{n}", "A", datetime(2026, 1, 3)) for n in range(5)]
    for rows in (first, first + [(5, "D1", None, "B", None)]):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(arrived)
        follow_schedule(spark, arrived, target)
    kept = spark.read.parquet(f"{target}/lines")
    assert sorted((r["batch"], r["line_id"]) for r in kept.collect()) == [(0, n) for n in range(5)] + [(1, 5)]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/sizes/batch=1").collect()] == [("D1", "B", 1, 0, None)]


def test_stream_gives_what_one_aggregate_gives(spark):
    root = data_dir("odd")
    lines = spark.read.parquet(f"{root}/student_schedule.parquet").withColumn("section", strip("master_timetable_id")).where("section != ''")
    expected = lines.groupBy("district_code", "section").agg(
        F.countDistinct("line_id"), F.countDistinct("student_id"), F.max("extracted_at"))
    got = schedule_intake_stream(spark, root)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
