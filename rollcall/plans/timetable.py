"""Reviews of the timetable: clashing classes, courses taken together, and titles that schools don't agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.text import WHITE_SPACE, blank_to_null, strip
from rollcall.plans.roster import Roster
from rollcall.session import written
from rollcall.sources.landing import read_landing


def timetable_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Students who are booked into two or more classes at the same time; sections of one blend are one class."""
    r = Roster.open(spark, root)
    time = ["term", "semester", "day", "period"]
    section = blank_to_null("master_timetable_id").alias("section")
    meetings = r.table("class_info").select("district_code", section, *time).dropna().distinct()
    joined = F.coalesce(F.struct(F.lit("blend").alias("kind"), F.col("blend_id").alias("id")), F.lit(None))
    own = F.struct(F.lit("section").alias("kind"), F.col("section").alias("id"))
    meetings = meetings.join(r.section_blend, ["district_code", "section"], "left").select(
        *meetings.columns, F.when(F.col("blend_id").isNotNull(), joined).otherwise(own).alias("class"))
    booked = r.table("student_schedule").select("district_code", "student_id", section).dropna().distinct()
    return booked.join(meetings, ["district_code", "section"]).groupBy("district_code", "student_id", *time).agg(
        F.size(F.collect_set("class")).cast("long").alias("classes"), F.array_sort(F.collect_set("section")).alias("sections")).where("classes >= 2")


def course_title_variants(spark: SparkSession, root: str) -> DataFrame:
    """Titles of courses that schools of a district list under several, with the one to agree on.

    Titles are compared in lower case and with single spaces.  The title of most schools is
    preferred, then that of most students.
    """
    r = Roster.open(spark, root)
    course, title = ["district_code", "course_code"], F.regexp_replace(F.lower(strip("title")), f"[{WHITE_SPACE}]+", " ").alias("title")
    listed = r.table("course_info").select(*course, title, "school_number").where("title <> ''")
    titles = listed.groupBy(*course, "title").agg(F.count_distinct("school_number").alias("schools"))
    several = titles.groupBy(*course).agg(F.count("*").alias("n")).where("n >= 2").select(*course)
    taken = r.table("student_schedule").where("student_id IS NOT NULL").select("district_code", "school_number", F.col("district_course_code").alias("course_code"), "student_id")
    shown = r.schedule_course_titles.select(*course, "school_number", title)
    students = taken.join(shown, [*course, "school_number"]).groupBy(*course, "title").agg(F.count_distinct("student_id").alias("students"))
    found = titles.join(several, course, "left_semi").join(students, [*course, "title"], "left").fillna(0, "students")
    order = Window.partitionBy(*course).orderBy(F.desc("schools"), F.desc("students"), "title")
    return found.select(*course, "title", "schools", "students", (F.row_number().over(order) == 1).alias("preferred"))


def course_combinations(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Sets of two or more courses that at least ``min_share`` of a district's students take all together.

    A set is left out if all who take it share a further course, since the larger set
    tells as much.  Students with the same courses are counted as one row, and sets grow
    course by course from those that are common themselves.
    """
    lines = read_landing(spark, root).table("student_schedule").where("student_id IS NOT NULL AND district_course_code IS NOT NULL")
    students = lines.groupBy("district_code", "student_id").agg(F.array_sort(F.collect_set("district_course_code")).alias("taken"))
    taken = written(students.groupBy("district_code", "taken").agg(F.count("*").alias("n")), "courses-taken")
    totals = taken.groupBy("district_code").agg(F.sum("n").alias("total"))
    share = F.col("students") / F.col("total")
    key = ["district_code", "courses"]
    found, smaller = [], None
    held = taken.select("district_code", "taken", "n", F.explode("taken").alias("course")).withColumn("courses", F.array("course"))
    while True:
        counts = held.groupBy(*key).agg(F.sum("n").alias("students")).join(totals, "district_code")
        common = written(counts.select(*key, "students", share.alias("share")).where(F.col("share") >= min_share), "course-sets")
        if smaller is not None:
            parts = common.select("district_code", "students", F.explode(F.transform("courses", lambda c: F.array_remove("courses", c))).alias("courses"))
            found.append(smaller.join(parts, [*key, "students"], "left_anti"))
        if common.isEmpty():
            break
        # A course is added only after the set's last, so each set arises once.
        held = written(held.join(common, key, "left_semi").select("district_code", "taken", "n", "courses", F.explode(
            F.filter("taken", lambda c: c > F.element_at("courses", -1))).alias("course")), "course-sets-taken")
        held = held.withColumn("courses", F.concat("courses", F.array("course")))
        smaller = common
    sets = found[0] if found else common
    for more in found[1:]:
        sets = sets.union(more)
    return sets.where(F.size("courses") >= 2)
