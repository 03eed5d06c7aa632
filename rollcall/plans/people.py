"""Students, Staff and Family, and the column rules they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.grades import grade_to_ceds as ceds_code
from rollcall.functions.registry import get_transform
from rollcall.functions.rules import email_template as email_template_rule
from rollcall.functions.rules import enroll_status as enroll_status_rule
from rollcall.functions.rules import map_role as map_role_rule
from rollcall.operators.mapping import MappingContext, apply_field_map
from rollcall.operators.relational import first_by, lookup_first
from rollcall.plans.roster import Roster

STUDENT_COLUMNS = [
    "line_id", "district_code", "user_id", "student_number", "first_name", "last_name", "date_of_birth", "grade",
    "enroll_status", "school_code", "homeroom", "prereg_school_code", "preferred_first_name",
    "preferred_last_name", "community_hours", "literacy_test_completed", "email_address",
]


def students(spark: SparkSession, root: str, email_domain: str | None = None) -> DataFrame:
    """Students table: one row per distinct demographic line, mapped by its district's profile."""
    kw = {"email_domain": email_domain} if email_domain else {}
    return Roster.open(spark, root, **kw).students.select(*STUDENT_COLUMNS)


def staff(spark: SparkSession, root: str) -> DataFrame:
    """Staff table: one row per distinct staff line, role from the teaching flag."""
    return Roster.open(spark, root).staff


def family(spark: SparkSession, root: str) -> DataFrame:
    """Family table: one row per distinct contact line, surname column chosen by profile."""
    return Roster.open(spark, root).family


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First staff line per district and teacher ID (exact text, nulls equal)."""
    st = Roster.open(spark, root).table("staff_info")
    out = first_by(st, ["district_code", "teacher_id"], ["line_id"], ["line_id", "school_number", "last_name"])
    return out.select("district_code", "teacher_id", "line_id", "school_number", "last_name")


def join_staff_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each staff line with the staff-system ID of the teacher's first roster entry."""
    r = Roster.open(spark, root)
    st = r.lines("staff_info").select("line_id", "district_code", "teacher_id")
    roster = r.src.roster_table()
    if roster is None:
        return st.select("line_id", "teacher_id", F.lit(None).cast("string").alias("staff_sourceid"))
    out = lookup_first(st, roster, [F.col("district_code"), F.col("teacher_id")], ["district_code", "teacher_id"],
                       ["line_id"], ["staff_sourceid"])
    return out.select("line_id", "teacher_id", "staff_sourceid")


# A plain-copy field map for the Students entity.
STUDENT_COPY_MAP = {
    "user_id": "Student Number",
    "student_number": "Student Number",
    "first_name": "Legal First Name",
    "last_name": "Legal Surname",
    "date_of_birth": "Date of birth",
    "school_code": "School Number",
    "homeroom": "Homeroom",
    "prereg_school_code": "Previous school number",
    "preferred_first_name": "Usual First Name",
    "preferred_last_name": "Usual surname",
    "email_address": "Student email address",
}


def map_columns(spark: SparkSession, root: str, field_map: dict | None = None) -> DataFrame:
    """Apply a field map's copy rules to the demographic lines."""
    d = Roster.open(spark, root).lines("student_demographic")
    return apply_field_map(d, "Map", field_map or STUDENT_COPY_MAP, keep=["line_id"])


def map_literal(spark: SparkSession, root: str, value: str | None = "") -> DataFrame:
    """A constant column that fills every demographic line."""
    d = Roster.open(spark, root).lines("student_demographic")
    return apply_field_map(d, "Map", {"value": {"value": value}}, keep=["line_id"])


def map_transform(spark: SparkSession, root: str) -> DataFrame:
    """Registered transforms applied to one column each: roles, grade codes, shortened titles."""
    r = Roster.open(spark, root)
    parts = [
        ("staff_info", "teaching_staff", "map_role"),
        ("student_demographic", "grade", "grade_to_ceds"),
        ("course_info", "title", "truncate_name"),
    ]
    out = None
    for role, column, name in parts:
        fn = get_transform(name)
        df = r.lines(role).select(
            F.lit(role).alias("source_table"), "line_id", fn(F.col(column)).cast("string").alias("value"))
        out = df if out is None else out.unionByName(df)
    return out


MISSING_RULES_MAP = {
    "a": {"column": "No Such Column"},
    "b": {"column": "Grade", "transform": "no_such_transform"},
    "c": "Grade",
}


def map_missing_as_null(spark: SparkSession, root: str) -> DataFrame:
    """Rules naming an absent column or an unknown transform give null columns; others go on."""
    d = Roster.open(spark, root).lines("student_demographic")
    return apply_field_map(d, "Map", MISSING_RULES_MAP, MappingContext(), keep=["line_id"])


def grade_to_ceds(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw grade of demographics and schedules with its CEDS code."""
    r = Roster.open(spark, root)
    raw = (r.table("student_demographic").select(F.col("grade").alias("raw"))
           .unionByName(r.table("student_schedule").select(F.col("grade").alias("raw"))).distinct())
    return raw.select("raw", ceds_code(F.col("raw")).alias("code"))


def map_role(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct teaching flag with the role it gives."""
    st = Roster.open(spark, root).table("staff_info")
    raw = st.select(F.col("teaching_staff").alias("raw")).distinct()
    return raw.select("raw", map_role_rule(F.col("raw")).alias("role"))


def enroll_status(spark: SparkSession, root: str) -> DataFrame:
    """Each demographic line's enrolment status."""
    d = Roster.open(spark, root).lines("student_demographic")
    return d.select("line_id", enroll_status_rule(d.columns).alias("enroll_status"))


DEFAULT_EMAIL_TEMPLATE = "{Student Number}@Example.org"


def email_template(spark: SparkSession, root: str, template: str = DEFAULT_EMAIL_TEMPLATE) -> DataFrame:
    """Each demographic line's email from a template of column slots."""
    d = Roster.open(spark, root).lines("student_demographic")
    return d.select("line_id", email_template_rule(template, d.columns).alias("email"))
