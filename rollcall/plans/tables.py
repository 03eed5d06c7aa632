"""The Classes and Enrollments tables: ordered unions of their branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.roster import Roster

CLASS_COLUMNS = ["district_code", "class_id", "name", "grade", "school_id", "start_date", "end_date"]
ENROLLMENT_COLUMNS = ["district_code", "class_id", "user_id", "role", "school_id"]


def classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes table: homeroom classes, then subject and blended classes, one row per class ID."""
    return Roster.open(spark, root).classes.select(*CLASS_COLUMNS)


def enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments table: one row per class, user and role; homeroom rows win over subject rows."""
    return Roster.open(spark, root).enrollments.select(*ENROLLMENT_COLUMNS)


def union_classes(spark: SparkSession, root: str) -> DataFrame:
    """Which branch each class ID comes from, and how many branches hold it."""
    return Roster.open(spark, root).classes_branches.select("class_id", "branch", "candidates")


def union_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Which of the five enrollment branches each enrollment key comes from."""
    return Roster.open(spark, root).enrollments_branches.select("class_id", "user_id", "role", "branch", "school_id")
