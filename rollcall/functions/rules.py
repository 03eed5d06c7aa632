"""Row-level business rules of the roster conversion, as Catalyst expressions.

Each function maps columns to a column; none of them calls Python per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null, col_of, is_blank, not_blank, strip

MAX_NAME_LENGTH = 100
UNKNOWN_COURSE = "Unknown Course"
UNASSIGNED_HOMEROOM_ID = "UnassignedHomeroom"
UNASSIGNED_HOMEROOM_NAME = "Unassigned Homeroom"
BLEND_PREFIX = "BLENDED_"


def map_role(flag: Column | str) -> Column:
    """'teacher' when the teaching flag is y (any case, padded); else 'administrator'."""
    v = F.lower(strip(col_of(flag)))
    return F.when(v == F.lit("y"), F.lit("teacher")).otherwise(F.lit("administrator"))


def enroll_status_from_status(status: Column | str) -> Column:
    """Stripped 'Active' or 'PreReg' stay (case-sensitive); everything else is 'Inactive'."""
    s = strip(col_of(status))
    return F.when(s.isin("Active", "PreReg"), s).otherwise(F.lit("Inactive"))


def enroll_status_from_withdraw_date(withdraw: Column | str) -> Column:
    """A blank withdraw date means 'Active'; any value, even a future date, 'Inactive'."""
    return F.when(is_blank(withdraw), F.lit("Active")).otherwise(F.lit("Inactive"))


def enroll_status(columns: list[str]) -> Column:
    """Enrolment status, choosing its source column from what the table has."""
    if "enrolment_status" in columns:
        return enroll_status_from_status("enrolment_status")
    if "withdraw_date" in columns:
        return enroll_status_from_withdraw_date("withdraw_date")
    return F.lit("Active")


def truncate_name(name: Column | str, max_len: int = MAX_NAME_LENGTH) -> Column:
    """Shorten to at most max_len characters.

    Longer text is cut at the last space within its first max_len - 3
    characters (or at max_len - 3 when there is none) and gets '...'.
    """
    n = col_of(name)
    keep = max_len - 3
    cut = F.regexp_replace(F.substring(n, 1, keep), r" [^ ]*\z", "")
    return F.when(F.length(n) <= max_len, n).otherwise(F.concat(cut, F.lit("...")))


def class_id_with_year(section: Column | str, year: Column) -> Column:
    """'<stripped section>_<year>', or '' when the section ID is blank."""
    s = strip(col_of(section))
    return F.when(is_blank(section), F.lit("")).otherwise(F.concat(s, F.lit("_"), year.cast("string")))


def class_name(last_name: Column, title: Column, section_letter: Column, year: Column) -> Column:
    """'[<last> ]<title>[ (<section>)] <year>', stripped parts, at most 100 characters."""
    last = blank_to_null(last_name)
    course = F.coalesce(blank_to_null(title), F.lit(UNKNOWN_COURSE))
    section = blank_to_null(section_letter)
    name = F.concat(
        F.coalesce(F.concat(last, F.lit(" ")), F.lit("")),
        course,
        F.coalesce(F.concat(F.lit(" ("), section, F.lit(")")), F.lit("")),
        F.lit(" "),
        year.cast("string"),
    )
    return truncate_name(name)


def homeroom_class_id(school: Column | str, homeroom: Column | str, year: Column) -> Column:
    """'<school>_<homeroom>_<year>'; a null homeroom is UnassignedHomeroom.  Nothing is stripped."""
    return F.concat(
        F.coalesce(col_of(school), F.lit("")),
        F.lit("_"),
        F.coalesce(col_of(homeroom), F.lit(UNASSIGNED_HOMEROOM_ID)),
        F.lit("_"),
        year.cast("string"),
    )


def homeroom_name(homeroom: Column | str, teacher_name: Column | str, year: Column) -> Column:
    """'<homeroom>[ - <teacher>] (<year>)', unstripped and never shortened."""
    room = F.when(is_blank(homeroom), F.lit(UNASSIGNED_HOMEROOM_NAME)).otherwise(col_of(homeroom))
    teacher = F.when(not_blank(teacher_name), F.concat(F.lit(" - "), col_of(teacher_name))).otherwise(F.lit(""))
    return F.concat(room, teacher, F.lit(" ("), year.cast("string"), F.lit(")"))


SESSION_COLUMNS = ("school_number", "teacher_id", "term", "semester", "day", "period")


def session_key(columns: list[str]) -> Column:
    """One teacher's timetable slot: school, stripped teacher, term, semester, day, period.

    Only the columns that exist take part; nulls count as ''.
    """
    parts = []
    for name in SESSION_COLUMNS:
        if name not in columns:
            continue
        c = strip(name) if name == "teacher_id" else F.col(name)
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws("_", *parts)


def blend_id(key: Column, year: Column) -> Column:
    return F.concat(F.lit(BLEND_PREFIX), key, F.lit("_"), year.cast("string"))


def blend_name(first_teacher_name: Column, titles: Column, grades: Column, year: Column) -> Column:
    """'[<teacher> ]<titles> (<grades>) <year>', at most 100 characters."""
    teacher = blank_to_null(first_teacher_name)
    name = F.concat(
        F.coalesce(F.concat(teacher, F.lit(" ")), F.lit("")),
        titles,
        F.lit(" ("),
        grades,
        F.lit(") "),
        year.cast("string"),
    )
    return truncate_name(name)


def user_role(staff_id: Column | str, student_id: Column | str) -> Column:
    """'teacher' for a present staff ID, else 'student' for a present student ID, else 'unknown'."""
    return (
        F.when(not_blank(staff_id), F.lit("teacher"))
        .when(not_blank(student_id), F.lit("student"))
        .otherwise(F.lit("unknown"))
    )


def user_id(staff_id: Column | str, student_id: Column | str) -> Column:
    """The first present of staff ID and student ID, unchanged, else 'UNKNOWN_ID'."""
    return (
        F.when(not_blank(staff_id), col_of(staff_id))
        .when(not_blank(student_id), col_of(student_id))
        .otherwise(F.lit("UNKNOWN_ID"))
    )


# Python's float() syntax: digit groups joined by single underscores, optional
# fraction and exponent, or nan / inf / infinity in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
_FLOAT_TEXT = (
    rf"^[+-]?(?:(?:(?:{_DIGITS})(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))$"
)


def safe_float(text: Column | str, default: float = 0.0) -> Column:
    """The text read as a double, or default when it is not a number."""
    s = strip(col_of(text))
    ok = F.coalesce(s.rlike(_FLOAT_TEXT), F.lit(False))
    value = F.regexp_replace(s, "_", "").try_cast("double")
    return F.when(ok, value).otherwise(F.lit(default).cast("double"))


def parse_template(template: str) -> list[tuple[str, str | None]]:
    """Split a lower-cased email template into (literal, slot) pairs.

    Only plain '{name}' slots and '{{' / '}}' escapes are accepted; format
    specifications and conversions depend on value types the extracts do not
    have, so they are rejected.
    """
    parts = []
    for literal, field, spec, conversion in string.Formatter().parse(template.lower()):
        if field is not None and (spec or conversion):
            raise ValueError(f"email template slot {{{field}}} uses a format specification, which is not supported")
        if field == "":
            raise ValueError("email template has an empty slot {}")
        parts.append((literal, field))
    return parts


def email_template(template: str, columns: list[str]) -> Column:
    """Fill '{column name}' slots of the lower-cased template from the row.

    A slot naming no column gives ''.  A null slot value makes the email null.
    """
    pieces: list[Column] = []
    for literal, field in parse_template(template):
        if literal:
            pieces.append(F.lit(literal))
        if field is None:
            continue
        name = field.strip().replace(" ", "_")
        pieces.append(F.col(f"`{name}`") if name in columns else F.lit(""))
    return F.concat(*pieces) if pieces else F.lit("")
