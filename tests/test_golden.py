"""A hand-traced district: every class and enrollment is known in advance.

The rows are made up for the test (one school, six students, four staff).
"""

import pytest
from pyspark.sql import functions as F

from rollcall.plans.roster import Roster
from rollcall.profiles import read_profile
from rollcall.sources.landing import ROLE_COLUMNS, Sources, role_schema


def table(spark, role, rows):
    cols = ROLE_COLUMNS[role]
    full = []
    for i, r in enumerate(rows):
        values = dict(zip(cols, [None] * len(cols)))
        values.update(r)
        full.append((i, "D1", *[values[c] for c in cols]))
    return spark.createDataFrame(full, role_schema(role))


@pytest.fixture(scope="module")
def roster(spark):
    demo = [
        dict(student_number="S1", student_id="S1", grade="K", school_number="100", homeroom="H1", teacher_id="T1",
             teacher_name="Ames", enrolment_status="Active"),
        dict(student_number="S2", student_id="S2", grade="1", school_number="100", homeroom="H1", teacher_id="T2",
             teacher_name="Bell", enrolment_status="PreReg"),
        dict(student_number="S3", student_id="S3", grade="03", school_number="100", enrolment_status="Withdrawn"),
        dict(student_number="S4", student_id="S4", grade="9", school_number="100", homeroom="H9", teacher_id="T3",
             teacher_name="Cho", enrolment_status="Active"),
        dict(student_number="S5", student_id="S5", grade="10", school_number="100", homeroom="H9", teacher_id="T3",
             teacher_name="Cho", enrolment_status="active"),
        dict(student_number="S6", student_id="S6", grade="KG", school_number="100", homeroom="H1", teacher_id="T1",
             teacher_name="Ames", enrolment_status="Active"),
    ]
    staff = [
        dict(teacher_id="T1", last_name="Ames", teaching_staff="Y", school_number="100"),
        dict(teacher_id="T2", last_name="Bell", teaching_staff="y", school_number="100"),
        dict(teacher_id="T3", last_name="Cho", teaching_staff="Y", school_number="100"),
        dict(teacher_id="T4", last_name="Diaz", teaching_staff="N", school_number="100"),
    ]
    contacts = [
        dict(first_name="Pat", last_name="Eng", email_address="pat@example.org", student_number="S1"),
        dict(first_name="Sam", last_name="Fox", student_number="S1"),
    ]
    course = [
        dict(school_number="100", course_code="MA9", title="Math 9"),
        dict(school_number="100", course_code="MA10", title="Math 10"),
        dict(school_number="100", course_code="EN9", title="English 9"),
    ]

    def sched(student, grade, section, course_code, teacher, letter):
        return dict(school_year="2025/2026", school_number="100", student_id=student, grade=grade,
                    master_timetable_id=section, district_course_code=course_code, teacher_id=teacher,
                    section_letter=letter)

    schedule = [
        sched("S4", "9", "M1", "MA9", "T3", "A"),
        sched("S5", "10", "M2", "MA10", "T3", "A"),
        sched("S4", "9", "M3", "EN9", "T4", "B"),
        sched("S4", "9", "M3", "EN9", "T4", "B"),
        sched("S1", "K", "M4", "ART", "T1", "A"),
        sched("S5", "10", "M5", "XX", "", None),
    ]

    def ci(teacher, name, section, code, period):
        return dict(school_number="100", teacher_id=teacher, teacher_name=name, master_timetable_id=section,
                    course_code=code, term="1", semester="1", day="A", period=period)

    class_info = [ci("T3", "Cho", "M1", "MA9", "1"), ci("T3", "Cho", "M2", "MA10", "1"),
                  ci("T4", "Diaz", "M2", "MA10", "1"), ci("T4", "Diaz", "M3", "EN9", "2")]
    tables = {
        "student_demographic": table(spark, "student_demographic", demo),
        "staff_info": table(spark, "staff_info", staff),
        "emergency_contacts": table(spark, "emergency_contacts", contacts),
        "student_schedule": table(spark, "student_schedule", schedule),
        "course_info": table(spark, "course_info", course),
        "class_info": table(spark, "class_info", class_info),
    }
    districts = spark.createDataFrame([("D1", "Test District", "standard", "tables")],
                                      "district_code string, district_name string, profile string, delivery string")
    return Roster(spark, Sources(districts=districts, tables=tables), as_of="2026-01-15")


def test_students(roster):
    rows = roster.students.orderBy("line_id").select("grade", "enroll_status").collect()
    assert [r.grade for r in rows] == ["KG", "01", "03", "09", "10", "UG"]
    assert [r.enroll_status for r in rows] == ["Active", "PreReg", "Inactive", "Active", "Inactive", "Active"]


def test_staff_and_family(roster):
    assert [r.role for r in roster.staff.orderBy("line_id").collect()] == [
        "teacher", "teacher", "teacher", "administrator"]
    assert roster.family.count() == 2


def test_classes(roster):
    got = {tuple(r) for r in roster.classes.select("class_id", "name", "grade", "school_id", "start_date",
                                                    "end_date").collect()}
    dates = ("100", "2025-08-25", "2026-07-25")
    assert got == {
        ("100_H1_2025", "H1 - Ames (2025)", "KG", *dates),
        ("100_UnassignedHomeroom_2025", "Unassigned Homeroom (2025)", "03", *dates),
        ("BLENDED_100_T3_1_1_A_1_2025", "Cho Math 10 / Math 9 (09/10) 2025", "", *dates),
        ("M3_2025", "Diaz English 9 (B) 2025", "09", *dates),
        ("M5_2025", "Unknown Course 2025", "10", *dates),
    }


def test_enrollments(roster):
    got = {tuple(r) for r in roster.enrollments.select("class_id", "user_id", "role", "school_id").collect()}
    blend = "BLENDED_100_T3_1_1_A_1_2025"
    assert got == {
        ("100_H1_2025", "S1", "student", "100"), ("100_H1_2025", "S2", "student", "100"),
        ("100_H1_2025", "T1", "teacher", "100"),
        ("100_UnassignedHomeroom_2025", "S3", "student", "100"),
        (blend, "S4", "student", "100"), (blend, "S5", "student", "100"),
        (blend, "T3", "teacher", "100"), (blend, "T4", "teacher", "100"),
        ("M3_2025", "S4", "student", "100"), ("M3_2025", "T4", "teacher", "100"),
        ("M5_2025", "S5", "student", "100"),
    }


def test_school_year_from_schedule(roster):
    row = roster.school_years.first()
    assert (row.year, row.source) == (2025, "schedule")


def test_district74_profile(spark):
    """A made-up district on the district74 profile: swapped names, templated email, student-number keys."""
    demo = [dict(student_number="N1", student_id="ID1", legal_first_name="Legal", legal_surname="Name",
                 usual_first_name="Usual", usual_surname="Nick", grade="2", school_number="200", homeroom="R2",
                 teacher_id=" T9 ", teacher_name="Kim", enrolment_status="Active"),
            dict(student_number="N2", student_id="ID2", grade="11", school_number="200")]
    schedule = [dict(school_year="2030-2031", school_number="200", student_id="ID2", student_number="N2",
                     grade="11", master_timetable_id="S1", district_course_code="C1", teacher_id="T9")]
    contacts = [dict(first_name="Pat", last_name="Ignored", surname="Surname", student_number="N1")]
    tables = {
        "student_demographic": table(spark, "student_demographic", demo),
        "staff_info": table(spark, "staff_info", [dict(teacher_id="T9", last_name="Kim", school_number="200")]),
        "emergency_contacts": table(spark, "emergency_contacts", contacts),
        "student_schedule": table(spark, "student_schedule", schedule),
        "course_info": table(spark, "course_info", [dict(school_number="200", course_code="C1", title="Art")]),
        "class_info": table(spark, "class_info", []),
    }
    districts = spark.createDataFrame([("D1", "Test District", "district74", "tables")],
                                      "district_code string, district_name string, profile string, delivery string")
    r = Roster(spark, Sources(districts=districts, tables=tables), email_domain="Example.ORG")
    s = r.students.orderBy("line_id").collect()
    assert (s[0].first_name, s[0].last_name, s[0].preferred_first_name) == ("Usual", "Nick", "Legal")
    assert [x.email_address for x in s] == ["N1@example.org", "N2@example.org"]
    assert r.family.first().last_name == "Surname"
    classes = {c.class_id: (c.start_date, c.end_date) for c in r.classes.collect()}
    assert classes == {"200_R2_2030": ("2025-08-25", "2026-07-25"), "S1_2030": ("2025-08-25", "2026-07-25")}
    got = {(e.class_id, e.user_id, e.role) for e in r.enrollments.collect()}
    assert got == {("200_R2_2030", "N1", "student"), ("200_R2_2030", "T9", "teacher"),
                   ("S1_2030", "N2", "student"), ("S1_2030", "T9", "teacher")}


OTHER_COLUMNS = """
global_config: {homeroom_grades: [KG]}
mappings:
  Students:
    source_files: {student_demographic: Students.txt}
    field_map:
      User ID: Student ID
      Begins: {use_academic_year: true}
      Start Date: {use_academic_year: true}
      School Key: {column: School Number, append_year_to_id: true}
  Staff:
    source_files: {staff_info: Staff.txt, staff_roster: Second.txt}
    field_map: {User ID: Teacher ID, Source ID: Staff SourceID, Missing: No Such Column}
  Family:
    field_map: {Student User ID: Student Number}
  Classes:
    field_map:
      Class ID: {column: Section Code, append_year_to_id: true}
      Start Date: {value: "2025-09-02"}
  Enrollments:
    field_map:
      User ID: {student_id_col: Student Number, staff_id_col: Teacher ID}
"""


def test_profile_from_yaml(spark):
    """A made-up district by a profile with its own columns, year rules and second staff source."""
    demo = [dict(student_number="N1", student_id="I1", grade="K", school_number="7", homeroom="H"),
            dict(student_number="N2", student_id="I2", grade="1")]
    schedule = [dict(school_year="2025/2026", school_number="7", student_number="N2", grade="1", master_timetable_id="old", teacher_id="T1")]
    tables = {role: table(spark, role, []) for role in ROLE_COLUMNS}
    tables |= {"student_demographic": table(spark, "student_demographic", demo), "staff_info": table(spark, "staff_info", [dict(teacher_id="T1")]),
               "student_schedule": table(spark, "student_schedule", schedule).withColumn("section_code", F.lit("S9"))}
    second = spark.createDataFrame([(2, "D1", "T1", "late"), (1, "D1", "T1", "first")], role_schema("staff_roster"))
    districts = spark.createDataFrame([("D1", "district74", "tables")], "district_code string, profile string, delivery string")
    sources = Sources(districts=districts, tables=tables, roster=second)
    r = Roster(spark, sources, profiles={"standard": read_profile(OTHER_COLUMNS)})

    def rows(df, entity):
        return sorted(tuple(row) for row in df.select(*[f"`{c}`" for _, c in r.entity_columns(entity)]).collect())

    assert rows(r.students, "Students") == [("I1", "2026-07-25", "2025-08-25", "7_2025"), ("I2", "2026-07-25", "2025-08-25", "")]
    assert rows(r.staff, "Staff") == [("T1", "first", None)]
    assert {(c.class_id, c.start_date) for c in r.classes.collect()} == {("7_H_2025", "2025-09-02"), ("S9_2025", "2025-09-02")}
    assert {(e.class_id, e.user_id) for e in r.enrollments.collect()} == {("7_H_2025", "N1"), ("S9_2025", "N2"), ("S9_2025", "T1")}
    del tables["student_schedule"]
    tables["student_schedule"] = table(spark, "student_schedule", schedule)
    with pytest.raises(ValueError, match="student_schedule lacks the column section_code"):
        Roster(spark, sources, profiles=r.profiles).classes
    tables["student_schedule"] = tables["student_schedule"].withColumn("section_code", F.lit("S9"))
    with pytest.raises(ValueError, match="student_schedule lacks the column pupil"):
        Roster(spark, sources, profiles={"standard": read_profile(OTHER_COLUMNS.replace("student_id_col: Student Number", "student_id_col: Pupil"))
                                         }).subject_enrollments


def test_school_and_grade_columns_of_a_profile(spark):
    """A made-up schedule that keeps school and grade under other names than usual."""
    own = OTHER_COLUMNS.replace('Start Date: {value: "2025-09-02"}', "Grade: Level\n      School ID: {column: Campus}").replace("Section Code", "Master Timetable ID")
    schedule = [dict(school_year="2025/2026", school_number="old", student_number="N2", grade="K", master_timetable_id="S1")]
    tables = {role: table(spark, role, []) for role in ROLE_COLUMNS}
    tables["student_schedule"] = table(spark, "student_schedule", schedule).withColumn("campus", F.lit("7")).withColumn("level", F.lit("4"))
    districts = spark.createDataFrame([("D1", "standard", "tables")], "district_code string, profile string, delivery string")
    r = Roster(spark, Sources(districts=districts, tables=tables), profiles={"standard": read_profile(own)})
    assert [(c.class_id, c.grade, c.school_id) for c in r.classes.collect()] == [("S1_2025", "04", "7")]
    assert [(e.user_id, e.school_id) for e in r.enrollments.collect()] == [("N2", "7")]
