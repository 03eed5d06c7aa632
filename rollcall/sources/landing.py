"""Landing tables: the extracts of many districts, one Parquet table per role.

Every landing table carries ``line_id`` (position of the line in its
district's extract; re-delivered lines repeat it with identical values) and
``district_code``.  The ``districts`` table names each district's profile and
how it delivers (``tables`` or ``files``).
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rollcall.profiles import ROLES

# Text columns of each role table, besides line_id and district_code.
ROLE_COLUMNS = {
    "student_demographic": [
        "student_number", "student_id", "legal_first_name", "legal_surname", "usual_first_name",
        "usual_surname", "date_of_birth", "grade", "school_number", "homeroom", "previous_school_number",
        "student_email_address", "enrolment_status", "withdraw_date", "teacher_id", "teacher_name",
    ],
    "staff_info": ["teacher_id", "first_name", "last_name", "email_address", "teaching_staff", "school_number"],
    "emergency_contacts": ["first_name", "last_name", "surname", "email_address", "student_number"],
    "student_schedule": [
        "school_year", "school_number", "student_id", "student_number", "grade", "master_timetable_id",
        "district_course_code", "course_code", "teacher_id", "section_letter", "primary_teacher",
    ],
    "course_info": ["school_number", "course_code", "title"],
    "class_info": [
        "school_number", "teacher_id", "teacher_name", "master_timetable_id", "course_code", "term",
        "semester", "day", "period",
    ],
}
ROSTER_COLUMNS = ["teacher_id", "staff_sourceid"]


def role_schema(role: str) -> T.StructType:
    cols = ROSTER_COLUMNS if role == "staff_roster" else ROLE_COLUMNS[role]
    return T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("district_code", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in cols]
    )


@dataclass
class Sources:
    """Role tables of one conversion, plus the districts they belong to.

    ``tables`` maps each role to a DataFrame with ``line_id``,
    ``district_code`` and text columns.  ``roster`` is the optional second
    staff source.
    """

    districts: DataFrame
    tables: Mapping[str, DataFrame]
    roster: "DataFrame | LazyRoster | None" = None

    def table(self, role: str) -> DataFrame:
        return self.tables[role]

    def roster_table(self) -> DataFrame | None:
        if isinstance(self.roster, LazyRoster):
            self.roster = self.roster.get()
        return self.roster


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


class LazyTables(Mapping):
    """Role -> DataFrame, opening each Parquet table on first use."""

    def __init__(self, spark: SparkSession, root: str, roles=ROLES):
        self._spark, self._root, self._roles = spark, root, tuple(roles)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, role: str) -> DataFrame:
        if role not in self._roles:
            raise KeyError(role)
        if role not in self._open:
            self._open[role] = read_table(self._spark, self._root, role)
        return self._open[role]

    def __iter__(self):
        return iter(self._roles)

    def __len__(self) -> int:
        return len(self._roles)


def read_landing(spark: SparkSession, root: str) -> Sources:
    """Open the landing tables under ``root``; each table is opened when first used."""
    districts = read_table(spark, root, "districts")
    return Sources(districts=districts, tables=LazyTables(spark, root), roster=LazyRoster(spark, root))


class LazyRoster:
    """The optional second staff source, opened on first use (None when absent)."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def get(self) -> DataFrame | None:
        try:
            return read_table(self._spark, self._root, "staff_roster")
        except AnalysisException:
            return None


def empty_role(spark: SparkSession, role: str) -> DataFrame:
    return spark.createDataFrame([], role_schema(role))
