"""Scalar rules on small rows built here, odd values included."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions import (
    class_id_with_year,
    class_name,
    email_template,
    grade_to_ceds,
    homeroom_class_id,
    homeroom_name,
    map_role,
    safe_float,
    strip,
    truncate_name,
    user_id,
    user_role,
)
from rollcall.functions.rules import enroll_status, parse_template
from rollcall.plans.roster import clock_year, parse_year_prefix


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def apply(spark, values, fn):
    df = one_column(spark, values)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_grade_codes(spark):
    raw = [" kf ", "1", "other", "KG", "0", None, "Kindergarten", "01", " 3 ", "Grade 4", "13", "14", "pre-k",
           "Infant/Toddler", "ungraded", "PS", "001", " 9\t"]
    want = ["KG", "01", "Other", "UG", "UG", "UG", "KG", "01", "03", "UG", "13", "UG", "PK", "IT", "UG", "UG", "UG",
            "09"]
    assert apply(spark, raw, grade_to_ceds) == want


def test_grade_map_is_not_idempotent(spark):
    once = apply(spark, ["K"], grade_to_ceds)
    twice = apply(spark, once, grade_to_ceds)
    assert once == ["KG"] and twice == ["UG"]


def test_role(spark):
    assert apply(spark, ["Y", " y ", "Yes", "N", None, "", "y　"], map_role) == [
        "teacher", "teacher", "administrator", "administrator", "administrator", "administrator", "teacher"]


def test_strip_matches_python(spark):
    values = [" a ", "\tb\n", " c ", "d　", "  ", "", "in ner", "\x1ce\x1f", "​x"]
    assert apply(spark, values, strip) == [v.strip() for v in values]


def test_enroll_status_from_status(spark):
    df = spark.createDataFrame([(v,) for v in ["Active", " Active ", "active", "PreReg", "Withdrawn", None]],
                               "enrolment_status string")
    got = [r[0] for r in df.select(enroll_status(df.columns)).collect()]
    assert got == ["Active", "Active", "Inactive", "PreReg", "Inactive", "Inactive"]


def test_enroll_status_from_withdraw_date(spark):
    df = spark.createDataFrame([(v,) for v in [None, "   ", "2099-01-01"]], "withdraw_date string")
    assert [r[0] for r in df.select(enroll_status(df.columns)).collect()] == ["Active", "Active", "Inactive"]
    none = spark.createDataFrame([("x",)], "other string")
    assert none.select(enroll_status(none.columns)).first()[0] == "Active"


def test_email_template(spark):
    df = spark.createDataFrame([("S1", "Ann"), (None, "Bo")], "student_number string, first_name string")
    got = [r[0] for r in df.select(email_template("{Student Number}@Example.org", df.columns)).collect()]
    assert got == ["S1@example.org", None]
    unknown = [r[0] for r in df.select(email_template("{Nope}.{First Name}@x", df.columns)).collect()]
    assert unknown == [".Ann@x", ".Bo@x"]
    braces = df.select(email_template("{{id}}{first name}", df.columns)).first()[0]
    assert braces == "{id}Ann"


def test_email_template_rejects_format_specs():
    with pytest.raises(ValueError):
        parse_template("{student number:05d}@x")


def test_truncate(spark):
    a100, a101 = "a" * 100, "b" * 101
    spaced = "c" * 96 + " " + "d" * 10
    got = apply(spark, [a100, a101, spaced, None, "short"], truncate_name)
    assert got == [a100, "b" * 97 + "...", "c" * 96 + "...", None, "short"]


def python_truncate(s, n=100):
    if len(s) <= n:
        return s
    p = s.rfind(" ", 0, n - 3)
    return (s[:p] if p >= 0 else s[: n - 3]) + "..."


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab \né中", min_size=0, max_size=140), min_size=1, max_size=8))
def test_truncate_matches_brute_force(spark, texts):
    assert apply(spark, texts, truncate_name) == [python_truncate(t) for t in texts]


def python_float(s, default=0.0):
    if s is None:
        return default
    try:
        return float(s)
    except ValueError:
        return default


def test_safe_float(spark):
    values = ["1", " 2.5 ", "1d", "X12", "1_0", "1__0", "_1", "nan", "-Infinity", "inf", "1e3", ".5", "5.", "",
              None, "+3", "1e", "0x10", "1_0.2_5e1_0"]
    got = apply(spark, values, safe_float)
    for v, g in zip(values, got):
        want = python_float(v)
        assert (math.isnan(g) and math.isnan(want)) or g == want, (v, g, want)


def test_ids_and_names(spark):
    year = F.lit(2025)
    df = spark.createDataFrame(
        [(" M1 ", "100", None, "Ames", "Math 9", " A "), ("", "100", "H1", None, None, None),
         (None, None, "  ", "  ", "  ", "")],
        "section string, school string, homeroom string, last string, title string, letter string")
    rows = df.select(
        class_id_with_year("section", year), homeroom_class_id("school", "homeroom", year),
        homeroom_name("homeroom", "last", year), class_name(F.col("last"), F.col("title"), F.col("letter"), year),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("M1_2025", "100_UnassignedHomeroom_2025", "Unassigned Homeroom - Ames (2025)", "Ames Math 9 (A) 2025"),
        ("", "100_H1_2025", "H1 (2025)", "Unknown Course 2025"),
        ("", "_  _2025", "Unassigned Homeroom (2025)", "Unknown Course 2025"),
    ]


def test_user_role_and_id(spark):
    df = spark.createDataFrame([(" T1 ", "S1"), ("  ", " S2 "), (None, None)], "t string, s string")
    rows = [tuple(r) for r in df.select(user_role("t", "s"), user_id("t", "s")).collect()]
    assert rows == [("teacher", " T1 "), ("student", " S2 "), ("unknown", "UNKNOWN_ID")]


def test_school_year_parsing(spark):
    df = one_column(spark, ["2025/2026", "25-26", " 2025", "2_02x", "abcd", None])
    assert [r[0] for r in df.select(parse_year_prefix(F.col("v"))).collect()] == [2025, None, 202, 202, None, None]
    dates = spark.createDataFrame([("2026-07-31",), ("2026-08-01",)], "d string")
    got = [r[0] for r in dates.select(clock_year(F.col("d").cast("date"))).collect()]
    assert got == [2025, 2026]
