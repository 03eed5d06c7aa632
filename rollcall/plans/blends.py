"""Blended classes: teacher sessions that hold sections of two or more grades.

A session is one teacher's timetable slot (school, teacher, term, semester,
day, period) in the class-information extract.  Blends are found per
session; two blends sharing a section stay separate, and the section's
students go to the blend with the greatest session key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.roster import Roster


def section_grade(spark: SparkSession, root: str) -> DataFrame:
    """One raw grade per section: of its distinct grades, the one whose first line comes last."""
    sg = Roster.open(spark, root).section_grades
    return sg.select("district_code", F.col("section").alias("master_timetable_id"), "grade")


def course_title(spark: SparkSession, root: str) -> DataFrame:
    """First non-null title per course code in each district, any school."""
    return Roster.open(spark, root).course_titles.select("district_code", "course_code", "title")


def lookup_section_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Each class-information line with its section's grade and its course's title."""
    cla = Roster.open(spark, root).class_line_attrs
    return cla.select("line_id", F.col("section").alias("master_timetable_id"),
                      F.col("section_grade").alias("grade"), "title")


def blend_id(spark: SparkSession, root: str) -> DataFrame:
    """Session key and blended class ID of each class-information line."""
    return Roster.open(spark, root).class_lines.select("line_id", "session_key", "blend_id")


def detect_blends(spark: SparkSession, root: str) -> DataFrame:
    """Blended classes with ID, session, school, member sections, grade range and name."""
    b = Roster.open(spark, root).blends_plan
    return b.select("district_code", "blend_id", "session_key", "school_id", "sections", "grades", "name")


def blend_grade_range(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct grade codes of each blend, joined by '/'."""
    return Roster.open(spark, root).blends_plan.select("blend_id", "grades")


def blend_course_titles(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct course titles of each blend, joined by ' / '."""
    return Roster.open(spark, root).blends_plan.select("blend_id", "titles")


def blend_name(spark: SparkSession, root: str) -> DataFrame:
    """Name of each blended class."""
    return Roster.open(spark, root).blends_plan.select("blend_id", "name")


def assign_section_blend(spark: SparkSession, root: str) -> DataFrame:
    """For each section in any blend, the member blend with the greatest session key."""
    sb = Roster.open(spark, root).section_blend
    return sb.select("district_code", F.col("section").alias("master_timetable_id"), "blend_id")


def blend_co_teachers(spark: SparkSession, root: str) -> DataFrame:
    """Every teacher on any class line of any section of each blend."""
    return Roster.open(spark, root).blend_teachers.select("blend_id", "teacher_id")


def explode_blend_teachers(spark: SparkSession, root: str) -> DataFrame:
    """One teacher enrollment per blend and co-teacher, with the blend's school."""
    bt = Roster.open(spark, root).blend_teacher_rows
    return bt.select("class_id", "user_id", "role", "school_id")
