"""The OneRoster export and the copy without personal data."""

import csv
import glob
import hashlib
import hmac
import os
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rollcall.plans.exports import deidentified_copy, export_oneroster, keyed_hash
from rollcall.plans.roster import Roster
from rollcall.profiles import ROLES


def read_files(folder, district):
    files = {}
    for path in glob.glob(f"{folder}/*.csv"):
        rows = []
        for part in glob.glob(f"{path}/district_code={district}/*.csv"):
            with open(part, encoding="utf-8", newline="") as f:
                rows += csv.DictReader(f)
        files[os.path.basename(path)[:-4]] = rows
    return files


def test_oneroster(spark, tmp_path):
    root = data_dir("odd")
    records = {tuple(r) for r in export_oneroster(spark, root, str(tmp_path)).collect()}
    r = Roster.open(spark, root, keys_by_district=True)
    number = {}
    for row in r.table("student_demographic").where("student_id IS NOT NULL").orderBy("line_id").collect():
        number.setdefault((row["district_code"], row["student_id"]), row["student_number"])
    profile = {d["district_code"]: d["profile"] for d in r.src.districts.where("delivery = 'tables'").collect()}
    users, school, orgs = defaultdict(set), {}, {(d, None) for d in profile}
    for row in r.students.collect():
        users[row["district_code"], row["user_id"], "student"].add("student")
        orgs.add((row["district_code"], row["school_code"]))
    for row in r.staff.collect():
        if (row["user_id"] or "").strip():
            users[row["district_code"], row["user_id"].strip(), "teacher"].add(row["role"])
            orgs.add((row["district_code"], row["school_id"]))
    for row in r.classes.collect():
        if row["school_id"] is not None:
            school[row["district_code"], row["class_id"]] = row["school_id"]
            orgs.add((row["district_code"], row["school_id"]))
    expected = {(d, "users", None, u, max(roles), None) for (d, u, _), roles in users.items()}
    expected |= {(d, "classes", c, None, None, s) for (d, c), s in school.items()} | {(d, "orgs", None, None, None, s) for d, s in orgs}
    aside = {(r["district_code"], r["class_id"], None, None) for r in r.classes.where("school_id IS NULL").collect()}
    for d, c, u, role, _ in r.enrollments.collect():
        u = number.get((d, u)) if role == "student" and profile[d] != "district74" else u
        if (d, u, role) in users and (d, c) in school:
            expected.add((d, "enrollments", c, u, role, school[d, c]))
        else:
            aside.add((d, c, u, role))
    assert {record[:6] for record in records} == expected
    assert len({(r[0], r[1], r[6]) for r in records}) == len(records)
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == aside

    for district in profile:
        files = read_files(tmp_path, district)
        ids = {name: {row.get("sourcedId") for row in rows} for name, rows in files.items()}
        for name in ("users", "classes", "orgs", "enrollments"):
            assert ids[name] == {r[6] for r in records if r[:2] == (district, name)} and len(files[name]) == len(ids[name])
        refers = {"orgSourcedIds": "orgs", "orgSourcedId": "orgs", "schoolSourcedId": "orgs", "parentSourcedId": "orgs", "courseSourcedId": "courses", "classSourcedId": "classes",
                  "userSourcedId": "users", "termSourcedIds": "academicSessions", "schoolYearSourcedId": "academicSessions"}
        for row in (row for rows in files.values() for row in rows):
            for column, file in refers.items():
                assert set(filter(None, row.get(column, "").split(","))) <= ids[file]
        assert {row["value"] for row in files["manifest"] if row["propertyName"] == "file.users"} == {"bulk"}


def test_enrollments_meet_their_users_where_they_are(spark):
    """A join by user must not move the enrollments once more."""
    r = Roster.open(spark, data_dir("odd"), keys_by_district=True)
    assert sorted(map(repr, r.enrollments_by_user.collect())) == sorted(map(repr, r.enrollments.collect()))
    user = ["district_code", "user_id", "role"]
    places = r.enrollments_by_user.select(*user, F.spark_partition_id().alias("place")).distinct()
    assert places.count() == places.select(*user).distinct().count() > 1
    assert places.select("place").distinct().count() > 1


def test_copy_without_personal_data(spark, tmp_path):
    root = data_dir("odd")
    returned = deidentified_copy(spark, root, "made-up secret", str(tmp_path))
    assert returned.count() == sum(spark.read.parquet(os.path.join(root, f"{role}.parquet")).count() for role in ROLES)
    invented = {}
    for role in ROLES:
        before = spark.read.parquet(os.path.join(root, f"{role}.parquet"))
        after = spark.read.parquet(f"{tmp_path}/{role}.parquet")
        assert after.dtypes == before.dtypes
        order = ["line_id", *[c for c in ("school_number", "course_code") if c in before.columns]]
        for old, new in zip(before.orderBy(*order).collect(), after.orderBy(*order).collect()):
            for column, a, b in zip(before.columns, old, new):
                if column in ("student_number", "student_id", "teacher_id") and (a or "").strip():
                    assert re.fullmatch(r"\s*", b.replace(b.strip(), "")) is not None and a.replace(a.strip(), "") == b.replace(b.strip(), "")
                    assert invented.setdefault((old["district_code"], a.strip()), b.strip()) == b.strip()
                elif a is not None and re.search("name|email|birth", column):
                    assert b == "".join("x" if unicodedata.category(c)[0] == "L" else "0" if unicodedata.category(c) == "Nd" else c for c in a)
                else:
                    assert a == b
    assert len(set(invented.values())) == len(invented)


def test_keyed_hash(spark):
    got = spark.range(1).select(keyed_hash("made-up", F.lit("é 7"))).first()[0]
    assert got == hmac.new(b"made-up", "é 7".encode(), hashlib.sha256).hexdigest()
    with pytest.raises(ValueError):
        keyed_hash("x" * 65, F.lit(""))
