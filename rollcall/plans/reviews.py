"""Reviews before an upload: what changed, who moved, what came late, and who would not match.

Each review takes every district alone, as its own conversion does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rollcall.functions.grades import grade_to_ceds
from rollcall.functions.rules import enroll_status, homeroom_class_id
from rollcall.functions.text import strip
from rollcall.plans.roster import Roster
from rollcall.profiles import ROLES
from rollcall.session import shuffle_partitions
from rollcall.sources.landing import Sources, read_landing


def _converted(r: Roster, df: DataFrame) -> DataFrame:
    """Rows of the districts that deliver landing tables."""
    codes = r.src.districts.where("delivery = 'tables'").select("district_code")
    return df.join(codes, "district_code", "left_semi")


def enrollment_diff(spark: SparkSession, root: str, cutoff: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Enrollments to add and to remove since the run that saw only lines exported before ``cutoff``.

    An enrollment whose school changed is removed and added.  ``class_change`` tells
    whether its class is new, gone or kept.
    """
    now = read_landing(spark, root)
    seen = F.col("extracted_at") < F.lit(cutoff).cast("timestamp")
    before = Sources(districts=now.districts, tables={role: now.table(role).where(seen) for role in ROLES})
    key = ["district_code", "class_id", "user_id", "role", "school_id"]
    runs = []
    for sources, old in ((before, True), (now, False)):
        r = Roster(spark, sources, keys_by_district=True)
        runs.append(_converted(r, r.enrollments).select(*key, F.lit(old).alias("old"), F.lit(not old).alias("new")))
    both = r.written(runs[0].union(runs[1]).repartition(shuffle_partitions(spark), *key).groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new")),
                     "enrollment-runs")
    classes = both.groupBy("district_code", "class_id").agg(F.max("old").alias("_old"), F.max("new").alias("_new"))
    changed = both.where("old <> new").alias("e").join(
        classes.alias("c"), F.expr("e.district_code = c.district_code AND e.class_id <=> c.class_id"))
    return changed.select(
        "e.district_code", "e.class_id", "user_id", "role",
        F.when(F.col("new"), F.lit("added")).otherwise(F.lit("removed")).alias("change"), "school_id",
        F.when(~F.col("_old"), F.lit("new")).when(~F.col("_new"), F.lit("gone")).otherwise(F.lit("kept")).alias("class_change"))


def student_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every demographic line of the students with lines at two or more schools, and the homeroom class it gives.

    Lines without a student number belong to no known student and are left out.
    """
    r = Roster.open(spark, root)
    student = ["district_code", "student_number"]
    d = r.lines("student_demographic")
    schools = d.groupBy(*student).agg(F.min("school_number").alias("_a"), F.max("school_number").alias("_b"))
    d = d.join(schools.where("_a <> _b").select(*student), student, "left_semi")
    lines = Window.partitionBy(*student)
    status = enroll_status(d.columns)
    d = r.with_params(d, ("profile", "year", "schedule_lines"))
    in_homeroom = r.homeroom_test(grade_to_ceds("grade")) & (F.col("schedule_lines") > 0)
    return d.select(
        "line_id", *student, F.row_number().over(lines.orderBy("line_id")).cast("long").alias("line_no"),
        (F.col("line_id") == F.max("line_id").over(lines)).alias("latest"), "school_number", "extracted_at",
        status.alias("enroll_status"),
        F.when(in_homeroom, homeroom_class_id("school_number", "homeroom", F.col("year"))).alias("class_id"))


def staff_multi_school(spark: SparkSession, root: str) -> DataFrame:
    """Teachers with staff lines at several schools, and whether the school of each of their classes is one of those."""
    r = Roster.open(spark, root, keys_by_district=True)
    staff = _converted(r, r.table("staff_info")).select("district_code", strip("teacher_id").alias("teacher_id"), "school_number")
    staff = staff.where("teacher_id <> ''").groupBy("district_code", "teacher_id").agg(
        F.array_sort(F.collect_set("school_number")).alias("staff_schools")).where(F.size("staff_schools") >= 2)
    taught = r.enrollments_branches.where("role = 'teacher'").select(
        "district_code", F.col("user_id").alias("teacher_id"), "class_id", "branch", "school_id")
    agrees = F.coalesce(F.array_contains("staff_schools", F.col("school_id")), F.lit(False))
    return staff.join(taught, ["district_code", "teacher_id"], "left").select(
        "district_code", "teacher_id", "class_id", "staff_schools", "branch", "school_id",
        F.when(F.col("branch").isNotNull(), agrees).alias("agrees"))


def upload_user_check(spark: SparkSession, root: str) -> DataFrame:
    """Users that the five tables do not agree on, with the number of rows behind each problem.

    IDs match as exact text.  A missing ID matches nothing.
    """
    r = Roster.open(spark, root, keys_by_district=True)
    # Rows per user, by what they say of the user.
    tables = [
        (r.enrollments, "user_id", {"learns": F.col("role") == "student", "teaches": F.col("role") == "teacher"}),
        (r.students, "user_id", {"student": F.lit(True), "active": F.col("enroll_status").isin("Active", "PreReg")}),
        (r.staff, "user_id", {"staff": F.lit(True), "teacher": F.col("role") == "teacher"}),
        (r.family, "student_user_id", {"family": F.lit(True)}),
    ]
    kinds = [kind for _, _, tests in tables for kind in tests]
    rows = reduce(DataFrame.union, [
        df.select("district_code", F.col(user).alias("user_id"), *[tests.get(k, F.lit(False)).alias(k) for k in kinds])
        for df, user, tests in tables])
    rows = _converted(r, rows).repartition(shuffle_partitions(spark), "district_code", "user_id")
    users = rows.groupBy("district_code", "user_id").agg(*[F.count_if(k).alias(k) for k in kinds])

    def without(kind: str):
        return F.col("user_id").isNull() | (F.col(kind) == 0)

    problems = {
        "student_unknown": ("learns", without("student")),
        "teacher_unknown": ("teaches", without("staff")),
        "teacher_is_administrator": ("teaches", ~without("staff") & (F.col("teacher") == 0)),
        "family_unknown": ("family", without("student")),
        "student_not_enrolled": ("active", without("learns")),
        "teacher_not_enrolled": ("teacher", without("teaches")),
    }
    found = F.array(*[F.struct(F.lit(name).alias("problem"), F.when(wrong, F.col(rows)).otherwise(0).alias("n"))
                      for name, (rows, wrong) in problems.items()])
    return users.select("district_code", "user_id", F.explode(found).alias("p")).where("p.n > 0").select(
        "district_code", "p.problem", "user_id", "p.n")


def late_lines_report(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    """Lines exported ``min_days`` or more after their table's first, and how many first-line picks they decide."""
    r = Roster.open(spark, root)
    tables = {role: r.table(role) for role in ROLES}
    roster = r.src.roster_table()
    names = [*ROLES, "staff_roster"]
    if roster is not None:
        tables["staff_roster"] = roster
    key = ["district_code", "table_name"]
    lines = reduce(DataFrame.union, [df.select("district_code", F.lit(name).alias("table_name"), "line_id", "extracted_at")
                                     for name, df in tables.items()])
    first = lines.groupBy(*key).agg(F.min("extracted_at").alias("_first"))
    late = F.col("extracted_at") >= F.col("_first") + F.make_dt_interval(hours=F.lit(24 * min_days))
    lines = lines.join(first, key).select(*key, "line_id", late.alias("late")).repartition(shuffle_partitions(spark), *key, "line_id")
    lines = r.written(lines.groupBy(*key, "line_id").agg(F.coalesce(F.max("late"), F.lit(False)).alias("late")), "lines")

    demographic = r.table("student_demographic")
    if r._homeroom_needs_profile:
        demographic = r.with_profile_only(demographic)
    homerooms = demographic.where(r.homeroom_test(grade_to_ceds("grade"))).groupBy("district_code", "school_number", "homeroom")
    titles = r.table("course_info").where("course_code IS NOT NULL AND title IS NOT NULL").groupBy("district_code", "course_code")
    first_line = F.min("line_id").alias("line_id")
    picks = {
        ("student_demographic", "pick"): homerooms.agg(first_line),
        ("staff_info", "pick"): r.table("staff_info").groupBy("district_code", "teacher_id").agg(first_line),
        ("course_info", "pick"): titles.agg(first_line),
        ("student_schedule", "pick"): r.subject_classes,
        ("student_schedule", "grade"): r.section_grades.withColumnRenamed("first_line", "line_id"),
    }
    picked = reduce(DataFrame.union, [df.select("district_code", F.lit(table).alias("table_name"), "line_id", F.lit(kind).alias("kind"))
                                      for (table, kind), df in picks.items()])
    picked = picked.join(lines, [*key, "line_id"], "left").groupBy(*key).agg(
        F.count_if(F.col("kind") == "pick").alias("picks"),
        F.count_if((F.col("kind") == "pick") & F.col("late")).alias("late_picks"),
        F.count_if((F.col("kind") == "grade") & F.col("late")).alias("late_grades"))
    counts = lines.groupBy(*key).agg(F.count("*").alias("lines"), F.count_if("late").alias("late_lines"))
    every = r.src.districts.where("delivery = 'tables'").select(
        "district_code", F.explode(F.array(*map(F.lit, names))).alias("table_name"))

    def number(name: str, *of: str):
        value = F.coalesce(F.col(name), F.lit(0))
        return (F.when(F.col("table_name").isin(*of), value) if of else value).alias(name)

    picking = sorted({table for table, _ in picks})
    return every.join(counts, key, "left").join(picked, key, "left").select(
        *key, number("lines"), number("late_lines"), F.try_divide("late_lines", "lines").alias("share"),
        number("picks", *picking), number("late_picks", *picking), number("late_grades", "student_schedule"))
