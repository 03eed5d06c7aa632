"""Subject classes and enrollments from the schedule, and the schedule line rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.grades import grade_to_ceds as ceds_code
from rollcall.functions.rules import class_id_with_year as class_id_with_year_rule
from rollcall.functions.rules import class_name as class_name_rule
from rollcall.functions.rules import safe_float as safe_float_rule
from rollcall.functions.rules import truncate_name as truncate_name_rule
from rollcall.functions.rules import user_id as user_id_rule
from rollcall.functions.rules import user_role as user_role_rule
from rollcall.functions.text import blank_to_null, strip
from rollcall.operators.relational import distinct_lines
from rollcall.plans.roster import Roster

CLASS_COLUMNS = ["district_code", "class_id", "name", "grade", "school_id", "start_date", "end_date"]
ENROLLMENT_COLUMNS = ["district_code", "class_id", "user_id", "role", "school_id"]


def subject_classes(spark: SparkSession, root: str) -> DataFrame:
    """One class per section or blend with a subject-grade schedule row."""
    return Roster.open(spark, root).subject_classes.select(*CLASS_COLUMNS)


def subject_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Students of sections and blends, all teachers of each blend, the teacher of each other section."""
    return Roster.open(spark, root).subject_enrollments.select(*ENROLLMENT_COLUMNS)


def resolve_class_id(spark: SparkSession, root: str) -> DataFrame:
    """Each subject row's class: its section's blend, else the section ID with the year."""
    s = distinct_lines(Roster.open(spark, root).subject_rows)
    return s.select("line_id", "class_id", "is_blend")


def anti_join_blended(spark: SparkSession, root: str) -> DataFrame:
    """Subject rows whose class is not a blend."""
    r = Roster.open(spark, root)
    s = distinct_lines(r.subject_rows).select("line_id", "district_code", "class_id")
    b = r.blends.select("district_code", F.col("blend_id").alias("class_id"))
    return s.join(b, ["district_code", "class_id"], "left_anti").select("line_id", "class_id")


def apply_blend_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Name and grade of each subject row's class: a blend's name and '', else the section's."""
    r = Roster.open(spark, root)
    s = distinct_lines(r.subject_rows)
    s = _with_schedule_lookups(r, s)
    b = r.blends.select("district_code", F.col("blend_id").alias("class_id"), F.col("name").alias("_blend_name"))
    s = s.join(b, ["district_code", "class_id"], "left")
    section_name = class_name_rule(F.col("_last"), F.col("_title"), F.col("section_letter"), F.col("year"))
    return s.select(
        "line_id", "class_id",
        F.when(F.col("is_blend"), F.col("_blend_name")).otherwise(section_name).alias("name"),
        F.when(F.col("is_blend"), F.lit("")).otherwise(F.col("grade_code")).alias("grade"))


def _with_schedule_lookups(r: Roster, s: DataFrame) -> DataFrame:
    return r.with_schedule_lookups(s)


def join_schedule_course(spark: SparkSession, root: str) -> DataFrame:
    """Each schedule line with its course code and the first matching course title of its school."""
    r = Roster.open(spark, root)
    s = r.lines("student_schedule").select("line_id", "district_code", "school_number", "district_course_code")
    course = r.schedule_course_titles.select(
        F.col("district_code").alias("_cd"), F.col("school_number").alias("_cs"),
        F.col("course_code").alias("_cc"), "title")
    s = s.join(course, (F.col("district_code") == F.col("_cd")) & F.col("school_number").eqNullSafe(F.col("_cs"))
               & F.col("district_course_code").eqNullSafe(F.col("_cc")), "left")
    return s.select("line_id", F.col("district_course_code").alias("course_code"), "title")


def join_schedule_staff(spark: SparkSession, root: str) -> DataFrame:
    """Each schedule line with its teacher's last name, by stripped teacher ID alone."""
    r = Roster.open(spark, root)
    s = r.lines("student_schedule").select("line_id", "district_code", strip("teacher_id").alias("teacher_id"))
    return s.join(r.schedule_staff_names, ["district_code", "teacher_id"], "left").select("line_id", "teacher_id", "last_name")


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Teacher and section IDs of each schedule line, stripped of surrounding white space."""
    s = Roster.open(spark, root).lines("student_schedule")
    return s.select("line_id", strip("teacher_id").alias("teacher_id"),
                    strip("master_timetable_id").alias("master_timetable_id"))


def filter_subject_grades(spark: SparkSession, root: str) -> DataFrame:
    """Schedule lines whose grade code is not a homeroom grade (null and unknown stay)."""
    r = Roster.open(spark, root)
    s = r.lines("student_schedule").select("line_id", "district_code", ceds_code("grade").alias("grade_code"))
    return s.where(~r.homeroom_test(F.col("grade_code")))


def filter_blank_ids(spark: SparkSession, root: str) -> DataFrame:
    """Schedule lines with a teacher ID that is not blank, with the stripped ID."""
    s = Roster.open(spark, root).lines("student_schedule")
    t = blank_to_null("teacher_id")
    return s.select("line_id", t.alias("teacher_id")).where(F.col("teacher_id").isNotNull())


def class_id_with_year(spark: SparkSession, root: str) -> DataFrame:
    """Section class ID of each schedule line."""
    r = Roster.open(spark, root)
    s = r.with_params(r.lines("student_schedule"), ("year",))
    return s.select("line_id", class_id_with_year_rule("master_timetable_id", F.col("year")).alias("class_id"))


def class_name(spark: SparkSession, root: str) -> DataFrame:
    """Section class name of each schedule line: teacher, course title, section letter and year."""
    r = Roster.open(spark, root)
    s = r.lines("student_schedule").select(
        "line_id", "district_code", "school_number", "district_course_code", "section_letter",
        strip("teacher_id").alias("teacher_id"))
    s = r.with_params(s, ("year",))
    s = _with_schedule_lookups(r, s)
    return s.select("line_id", class_name_rule(F.col("_last"), F.col("_title"), F.col("section_letter"),
                                               F.col("year")).alias("name"))


def user_role(spark: SparkSession, root: str) -> DataFrame:
    """Role of each schedule line's user."""
    s = Roster.open(spark, root).lines("student_schedule")
    return s.select("line_id", user_role_rule("teacher_id", "student_id").alias("role"))


def user_id(spark: SparkSession, root: str) -> DataFrame:
    """User ID of each schedule line: staff ID, else student ID, else UNKNOWN_ID."""
    s = Roster.open(spark, root).lines("student_schedule")
    return s.select("line_id", user_id_rule("teacher_id", "student_id").alias("user_id"))


def truncate_name(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct course title with its shortened form."""
    c = Roster.open(spark, root).table("course_info")
    t = c.where(F.col("title").isNotNull()).select("title").distinct()
    return t.select("title", truncate_name_rule(F.col("title")).alias("short"))


def safe_float(spark: SparkSession, root: str, default: float = 0.0) -> DataFrame:
    """Each class-information line's period read as a number, or the default."""
    c = Roster.open(spark, root).lines("class_info")
    return c.select("line_id", safe_float_rule("period", default).alias("value"))
