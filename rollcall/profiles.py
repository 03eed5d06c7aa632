"""District mapping profiles.

A profile names the extract file of each source role and maps every output
entity's columns to source columns or rules.  The three profiles below cover
the district variants in use: ``standard``, ``district48`` (other file names)
and ``district74`` (usual and legal names swapped, email from a template,
fixed class dates, students keyed by student number).

Field-map rules, tried in this order:

* ``"Source Column"`` copies a column, matched ignoring case and surrounding
  white space, spaces read as underscores.
* ``{"value": v}`` is a constant.
* ``{"use_academic_year": True}`` is the year's start date for target
  ``Start Date`` and its end date for any other target.
* ``{"column": c, "append_year_to_id": True}`` is ``<c>_<year>``.
* ``{"column": c, "transform": name}`` applies a registered transform.
* ``{"format": template}`` (Students ``Email Address`` only) fills a template.
* Students ``EnrollStatus`` is always derived from the status columns.

A rule naming an absent column or an unknown transform gives a null column.
"""

from __future__ import annotations

import copy

from rollcall.functions.grades import HOMEROOM_GRADES

ROLES = (
    "student_demographic",
    "staff_info",
    "emergency_contacts",
    "student_schedule",
    "course_info",
    "class_info",
)

ENTITIES = ("Students", "Staff", "Family", "Classes", "Enrollments")

# Output entity -> [(target name in the written file, column name in DataFrames)].
ENTITY_COLUMNS = {
    "Students": [
        ("User ID", "user_id"),
        ("Student Number", "student_number"),
        ("First Name", "first_name"),
        ("Last Name", "last_name"),
        ("Date of Birth", "date_of_birth"),
        ("Grade", "grade"),
        ("EnrollStatus", "enroll_status"),
        ("SchoolCode", "school_code"),
        ("Homeroom", "homeroom"),
        ("PreRegSchoolCode", "prereg_school_code"),
        ("Preferred First Name", "preferred_first_name"),
        ("Preferred Last Name", "preferred_last_name"),
        ("Community Hours", "community_hours"),
        ("Literacy Test Completed", "literacy_test_completed"),
        ("Email Address", "email_address"),
    ],
    "Staff": [
        ("User ID", "user_id"),
        ("First Name", "first_name"),
        ("Last Name", "last_name"),
        ("Email", "email"),
        ("Role", "role"),
        ("School ID", "school_id"),
    ],
    "Family": [
        ("First Name", "first_name"),
        ("Last Name", "last_name"),
        ("Email", "email"),
        ("Student User ID", "student_user_id"),
    ],
    "Classes": [
        ("Class ID", "class_id"),
        ("Name", "name"),
        ("Grade", "grade"),
        ("School ID", "school_id"),
        ("Start Date", "start_date"),
        ("End Date", "end_date"),
    ],
    "Enrollments": [
        ("Class ID", "class_id"),
        ("User ID", "user_id"),
        ("Role", "role"),
        ("School ID", "school_id"),
    ],
}

# The primary source of each entity: an entity whose primary source has no
# lines is skipped.
PRIMARY_ROLE = {
    "Students": "student_demographic",
    "Staff": "staff_info",
    "Family": "emergency_contacts",
    "Classes": "student_schedule",
    "Enrollments": "student_schedule",
}

_STANDARD = {
    "files": {
        "student_demographic": "StudentDemographicInformation.txt",
        "staff_info": "StaffInformationEnhanced.txt",
        "emergency_contacts": "EmergencyContactInformation.txt",
        "student_schedule": "StudentSchedule.txt",
        "course_info": "CourseInformation.txt",
        "class_info": "ClassInformationEnh.txt",
    },
    "homeroom_grades": list(HOMEROOM_GRADES),
    "mappings": {
        "Students": {
            "User ID": "Student Number",
            "Student Number": "Student Number",
            "First Name": "Legal First Name",
            "Last Name": "Legal Surname",
            "Date of Birth": "Date of birth",
            "Grade": {"column": "Grade", "transform": "grade_to_ceds"},
            "EnrollStatus": None,
            "SchoolCode": "School Number",
            "Homeroom": "Homeroom",
            "PreRegSchoolCode": "Previous school number",
            "Preferred First Name": "Usual First Name",
            "Preferred Last Name": "Usual surname",
            "Community Hours": {"value": ""},
            "Literacy Test Completed": {"value": ""},
            "Email Address": "Student email address",
        },
        "Staff": {
            "User ID": "Teacher Id",
            "First Name": "First Name",
            "Last Name": "Last Name",
            "Email": "Email Address",
            "Role": {"column": "Teaching Staff", "transform": "map_role"},
            "School ID": "School Number",
        },
        "Family": {
            "First Name": "First Name",
            "Last Name": "Last Name",
            "Email": "Email Address",
            "Student User ID": "Student Number",
        },
        "Classes": {
            "Class ID": {"column": "Master Timetable ID", "append_year_to_id": True},
            "Start Date": {"use_academic_year": True},
            "End Date": {"use_academic_year": True},
        },
        "Enrollments": {
            "Class ID": {"column": "Master Timetable ID", "append_year_to_id": True},
            "User ID": {"student_id_col": "Student ID", "staff_id_col": "Teacher ID"},
        },
    },
}


def _district48() -> dict:
    p = copy.deepcopy(_STANDARD)
    p["files"]["student_demographic"] = "StudentDemographicEnhanced.txt"
    p["files"]["staff_info"] = "StaffInformation.txt"
    return p


# Email domain of district 74's student addresses.
DISTRICT74_EMAIL_DOMAIN = "sd74.bc.ca"


def district74_email_template(domain: str = DISTRICT74_EMAIL_DOMAIN) -> str:
    return "{Student Number}@" + domain


def _district74(email_domain: str = DISTRICT74_EMAIL_DOMAIN) -> dict:
    p = copy.deepcopy(_STANDARD)
    p["files"]["staff_info"] = "StaffInformation.txt"
    p["files"]["emergency_contacts"] = "ParentInformation.txt"
    p["files"]["student_schedule"] = "studentcourseselection.txt"
    students = p["mappings"]["Students"]
    students["First Name"] = "Usual first name"
    students["Last Name"] = "Usual surname"
    students["Preferred First Name"] = "Legal first name"
    students["Preferred Last Name"] = "Legal surname"
    students["Email Address"] = {"format": district74_email_template(email_domain)}
    p["mappings"]["Family"]["Last Name"] = "Surname"
    p["mappings"]["Classes"]["Start Date"] = {"value": "2025-08-25", "use_academic_year": False}
    p["mappings"]["Classes"]["End Date"] = {"value": "2026-07-25", "use_academic_year": False}
    p["mappings"]["Enrollments"]["User ID"] = {"student_id_col": "Student Number", "staff_id_col": "Teacher ID"}
    return p


def builtin_profiles(email_domain: str = DISTRICT74_EMAIL_DOMAIN) -> dict[str, dict]:
    """The three district profiles, by name."""
    return {
        "standard": copy.deepcopy(_STANDARD),
        "district48": _district48(),
        "district74": _district74(email_domain),
    }


def read_profile(text: str) -> dict:
    """A profile from the YAML text of a mapping file.

    Each of its ``mappings`` names an entity's ``source_files`` by role and its
    ``field_map``; ``global_config`` lists the ``homeroom_grades``.
    """
    import yaml

    config = yaml.safe_load(text)
    files = {role: name for m in config["mappings"].values() for role, name in (m.get("source_files") or {}).items()}
    return {"files": files, "homeroom_grades": config["global_config"]["homeroom_grades"],
            "mappings": {entity: m["field_map"] for entity, m in config["mappings"].items()}}


def early_years_profile() -> dict:
    """The standard profile for districts that keep homerooms up to grade 3, with start dates, yearly school keys and staff source IDs."""
    p = copy.deepcopy(_STANDARD)
    p["homeroom_grades"] = ["KG", "01", "02", "03"]
    p["mappings"]["Students"] |= {"User ID": "Student ID", "Start Date": {"use_academic_year": True},
                                  "School Key": {"column": "School Number", "append_year_to_id": True}}
    p["mappings"]["Staff"]["Source ID"] = "Staff SourceID"
    return p


def source_column(name: str) -> str:
    """How a field map's column reference is matched: stripped, lower-cased, spaces as underscores."""
    return name.strip().lower().replace(" ", "_")


def student_key_column(profile: dict) -> str:
    """Demographic / schedule column that identifies a student in enrollments."""
    rule = profile["mappings"]["Enrollments"].get("User ID") or {}
    return source_column(rule.get("student_id_col", "Student ID"))


def section_column(profile: dict) -> str:
    """Schedule column that identifies a section."""
    rule = profile["mappings"]["Classes"].get("Class ID") or {}
    return source_column(rule.get("column", "Master Timetable ID"))


def staff_key_column(profile: dict) -> str:
    """Column that identifies a teacher in every table."""
    rule = profile["mappings"]["Enrollments"].get("User ID") or {}
    return source_column(rule.get("staff_id_col", "Teacher ID"))


def _named_column(rule, default: str) -> str:
    """The source column of a rule that is a column's name or holds one."""
    return source_column((rule.get("column") if isinstance(rule, dict) else rule) or default)


def class_grade_column(profile: dict) -> str:
    """Schedule column that holds the grade."""
    return _named_column(profile["mappings"]["Classes"].get("Grade"), "Grade")


def class_school_column(profile: dict) -> str:
    """Schedule column that holds the school."""
    return _named_column(profile["mappings"]["Classes"].get("School ID"), "School Number")


def student_column(profile: dict, field: str, default: str) -> str:
    """Demographic column from which homerooms take what Students shows as ``field``."""
    return _named_column(profile["mappings"]["Students"].get(field), default)
