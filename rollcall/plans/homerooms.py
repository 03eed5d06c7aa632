"""Homeroom classes and their enrollments.

Students in homeroom grades are rostered by school and homeroom.  Their class
ID is a function of that key, so students reach their class by computing the
ID, not by joining to the class table; the null homeroom (often the largest
group) never meets a null-key join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.grades import grade_to_ceds as ceds_code
from rollcall.functions.rules import homeroom_class_id as homeroom_class_id_rule
from rollcall.functions.rules import homeroom_name as homeroom_name_rule
from rollcall.functions.text import blank_to_null
from rollcall.operators.relational import distinct_lines
from rollcall.plans.roster import Roster

CLASS_COLUMNS = ["district_code", "class_id", "name", "grade", "school_id", "start_date", "end_date"]
ENROLLMENT_COLUMNS = ["district_code", "class_id", "user_id", "role", "school_id"]


def filter_homeroom_grades(spark: SparkSession, root: str) -> DataFrame:
    """Demographic lines whose grade code is a homeroom grade, with that code."""
    r = Roster.open(spark, root)
    d = r.lines("student_demographic").select("line_id", "district_code", ceds_code("grade").alias("grade_code"))
    return d.where(r.homeroom_test(F.col("grade_code")))


def distinct_homerooms(spark: SparkSession, root: str) -> DataFrame:
    """First homeroom-grade line per school and homeroom, with the number of lines in the group."""
    r = Roster.open(spark, root)
    d = r.table("student_demographic").select(
        "line_id", "district_code", "school_number", "homeroom", "teacher_id", "teacher_name",
        ceds_code("grade").alias("grade_code"))
    d = d.where(r.homeroom_test(F.col("grade_code")))
    keys = ["district_code", "school_number", "homeroom"]
    g = d.groupBy(*keys).agg(
        F.min(F.struct("line_id", "grade_code", "teacher_id", "teacher_name")).alias("_f"),
        F.countDistinct("line_id").alias("students"))
    return g.select(
        *keys, F.col("_f.line_id").alias("line_id"), F.col("_f.grade_code").alias("grade_code"),
        blank_to_null(F.col("_f.teacher_id")).alias("teacher_id"), F.col("_f.teacher_name").alias("teacher_name"),
        F.col("students").cast("long").alias("students"))


def homeroom_classes(spark: SparkSession, root: str) -> DataFrame:
    """One class per school and homeroom of homeroom-grade students."""
    return Roster.open(spark, root).homeroom_classes.select(*CLASS_COLUMNS)


def homeroom_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Homeroom-grade students in their homeroom class, plus each homeroom's first-line teacher."""
    return Roster.open(spark, root).homeroom_enrollments.select(*ENROLLMENT_COLUMNS)


def homeroom_teacher(spark: SparkSession, root: str) -> DataFrame:
    """The teacher of each homeroom class: the stripped teacher ID on its first line, if any."""
    hc = Roster.open(spark, root).homeroom_classes
    return hc.where(F.col("teacher_id").isNotNull()).select("class_id", "teacher_id")


def join_homeroom_students(spark: SparkSession, root: str) -> DataFrame:
    """Each homeroom-grade line with the class of its school and homeroom."""
    r = Roster.open(spark, root)
    hl = distinct_lines(r.homeroom_lines)
    return hl.select("line_id", homeroom_class_id_rule("school_number", "homeroom", F.col("year")).alias("class_id"))


def homeroom_class_id(spark: SparkSession, root: str) -> DataFrame:
    """Homeroom class ID of each homeroom-grade line."""
    r = Roster.open(spark, root)
    d = _homeroom_grade_lines_with_year(r)
    return d.select("line_id", homeroom_class_id_rule("school_number", "homeroom", F.col("year")).alias("class_id"))


def homeroom_name(spark: SparkSession, root: str) -> DataFrame:
    """Homeroom class name of each homeroom-grade line."""
    r = Roster.open(spark, root)
    d = _homeroom_grade_lines_with_year(r)
    return d.select("line_id", homeroom_name_rule("homeroom", "teacher_name", F.col("year")).alias("name"))


def _homeroom_grade_lines_with_year(r: Roster) -> DataFrame:
    d = r.lines("student_demographic")
    d = d.where(r.homeroom_test(ceds_code("grade")))
    return r.with_params(d, ("profile", "year"))
