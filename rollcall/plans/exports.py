"""Rosters for others: in the OneRoster standard, and as a copy of the input without personal data."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null, not_blank, strip
from rollcall.operators.relational import first_by
from rollcall.plans.roster import Roster
from rollcall.profiles import ROLES, student_key_column
from rollcall.session import new_work_dir, written
from rollcall.sources.landing import ROLE_COLUMNS, read_landing
from rollcall.sources.sink import CSV_WRITE_OPTIONS

PERSON_IDS = ("student_number", "student_id", "teacher_id")
PERSONAL = ("legal_first_name", "legal_surname", "usual_first_name", "usual_surname", "first_name", "last_name", "surname", "teacher_name",
            "student_email_address", "email_address", "date_of_birth")
HASH_BLOCK = 64  # bytes that SHA-256 takes in at once

RECORD = ["district_code", "file", "class_id", "user_id", "role", "school_id"]
# Files of OneRoster 1.1 that this export leaves out.
ABSENT_FILES = ("categories", "classResources", "courseResources", "demographics", "lineItems", "resources", "results")


def _sourced_id(file: str, *parts) -> Column:
    """An ID that depends on what it names alone; lengths keep parts apart."""
    values = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]
    return F.substring(F.sha2(F.concat_ws(":", F.lit(file), *[x for v in values for x in (F.length(v).cast("string"), v)]), 256), 1, 32)


def _users(r: Roster) -> DataFrame:
    """``district_code``, ``user_id``, ``role``, names, email, grade and schools of everyone with an ID."""
    students = r.student_rows.select("district_code", "user_id", F.lit("student").alias("role"), "line_id", "first_name", "last_name",
                                     F.col("email_address").alias("email"), "grade", F.col("school_code").alias("school_id"),
                                     (F.col("enroll_status") != "Inactive").alias("enabled"))
    staff = r.staff.select("district_code", blank_to_null("user_id").alias("user_id"), "role", "line_id", "first_name", "last_name", "email",
                           F.lit(None).cast("string").alias("grade"), "school_id", F.lit(True).alias("enabled"))
    about = F.min(F.struct("line_id", "first_name", "last_name", "email", "grade")).alias("about")
    users = students.union(staff).where("user_id IS NOT NULL").groupBy("district_code", "user_id", (F.col("role") == "student").alias("learns")).agg(
        F.max("role").alias("role"), about, F.array_sort(F.collect_set("school_id")).alias("schools"), F.max("enabled").alias("enabled"))
    return users.select("district_code", "user_id", "role", "about.*", "schools", "enabled")


def _enrollments(r: Roster, users: DataFrame, classes: DataFrame) -> DataFrame:
    """Enrollments with ``school_id`` of their class and ``known``, null where it or the user is missing.

    Students are named as in Students: by number, also where the profile enrolls by another ID.
    Enrollments move twice only: to their users, then to their classes.
    """
    by_id = r.profile_choice({name: F.lit(student_key_column(p) == "student_id") for name, p in r.profiles.items()})
    known = users.select("district_code", "user_id", F.when(F.col("role") == "student", "student").otherwise("teacher").alias("role"), F.lit(True).alias("known"))
    lines = r.table("student_demographic").where("student_id IS NOT NULL")
    numbers = first_by(lines, ["district_code", "student_id"], ["line_id"], ["student_number"])
    numbered = numbers.join(known.where("role = 'student'").withColumnRenamed("user_id", "student_number"), ["district_code", "student_number"], "left")
    # Everyone by the ID that enrollments hold, with the one that users have.
    people = r.with_params(known, ("profile",)).where((F.col("role") != "student") | ~by_id).select(
        "district_code", "user_id", "role", F.col("user_id").alias("named"), "known").union(
        r.with_params(numbered, ("profile",)).where(by_id).select("district_code", "student_id", F.lit("student"), "student_number", "known"))
    e = r.with_params(r.enrollments_by_user.drop("school_id").join(people, ["district_code", "user_id", "role"], "left"), ("profile",))
    named = F.when((F.col("role") == "student") & by_id, F.col("named")).otherwise(F.col("user_id")).alias("user_id")
    e = e.select("district_code", "class_id", named, "role", "known").repartition(r.enrollment_parts, "district_code", "class_id").distinct()
    return e.join(classes.select("district_code", "class_id", "school_id"), ["district_code", "class_id"], "left")


def export_oneroster(spark: SparkSession, root: str, folder: str, as_of=None) -> DataFrame:
    """Write all districts' rosters in OneRoster 1.1 CSV to ``folder`` and return the records of four of the files.

    Each file is a folder such as ``users.csv`` with one part per district.  Classes without
    a school, and enrollments whose class or user is missing, are set aside in
    ``quarantine``; every reference in the other files resolves.
    """
    r = Roster(spark, read_landing(spark, root), as_of=as_of, keys_by_district=True)
    districts = r.params.where("delivery = 'tables'").select("district_code", "year")

    def here(df: DataFrame) -> DataFrame:
        return df.join(districts.select("district_code"), "district_code", "left_semi")

    org = _sourced_id("orgs", "school_id")
    users = written(here(_users(r)), "users")
    every_class = written(here(r.classes_branches), "classes")
    has_school = not_blank("school_id")
    classes = every_class.where(has_school)
    schools = users.select("district_code", F.explode("schools").alias("school_id")).union(classes.select("district_code", "school_id")).where(has_school).distinct()
    orgs = schools.union(districts.select("district_code", F.lit(None)))
    enrolled = written(here(_enrollments(r, users, classes)), "enrollments")
    resolved = F.col("school_id").isNotNull() & F.col("known").isNotNull()
    enrollments = enrolled.where(resolved)

    user_id = _sourced_id("users", F.when(F.col("role") == "student", "student").otherwise("staff"), "user_id")
    class_id, course_id = _sourced_id("classes", "class_id"), _sourced_id("courses", "class_id")
    session = _sourced_id("academicSessions", F.col("year").cast("string"))
    dated = classes.join(districts, "district_code")
    user_orgs = F.transform(F.filter("schools", not_blank), lambda s: _sourced_id("orgs", s))
    properties = {"manifest.version": "1.0", "oneroster.version": "1.1", "source.systemName": "rollcall", "source.systemCode": "rollcall"}
    properties |= {f"file.{f}": "bulk" for f in ("academicSessions", "classes", "courses", "enrollments", "orgs", "users")}
    properties |= {f"file.{f}": "absent" for f in ABSENT_FILES}
    # The fields that the standard requires, and those that the roster can fill.
    files = {
        "manifest": (districts.select("district_code", F.explode(F.create_map(*[F.lit(x) for pair in sorted(properties.items()) for x in pair])).alias("name", "text")),
                     {"propertyName": "name", "value": "text"}),
        "academicSessions": (districts, {"sourcedId": session, "title": F.concat("year", F.lit("/"), F.col("year") + 1), "type": F.lit("schoolYear"),
                                         "startDate": F.concat("year", F.lit("-08-25")), "endDate": F.concat(F.col("year") + 1, F.lit("-07-25")), "schoolYear": F.col("year") + 1}),
        "orgs": (orgs, {"sourcedId": org, "name": F.coalesce("school_id", "district_code"), "type": F.when(F.col("school_id").isNull(), "district").otherwise("school"),
                        "identifier": F.coalesce("school_id", "district_code"), "parentSourcedId": F.when(F.col("school_id").isNotNull(), _sourced_id("orgs", F.lit(None)))}),
        "courses": (dated, {"sourcedId": course_id, "schoolYearSourcedId": session, "title": "name", "orgSourcedId": org}),
        "classes": (dated, {"sourcedId": class_id, "title": "name", "grades": "grade", "courseSourcedId": course_id, "classCode": "class_id",
                            "classType": F.when(F.col("branch") == "homeroom", "homeroom").otherwise("scheduled"),
                            "schoolSourcedId": org, "termSourcedIds": session}),
        "users": (users, {"sourcedId": user_id, "enabledUser": "enabled", "orgSourcedIds": F.coalesce(F.nullif(F.array_join(user_orgs, ","), F.lit("")), _sourced_id("orgs", F.lit(None))),
                          "role": "role", "username": "user_id", "givenName": F.coalesce("first_name", F.lit("")), "familyName": F.coalesce("last_name", F.lit("")),
                          "identifier": "user_id", "email": "email", "grades": "grade"}),
        "enrollments": (enrollments, {"sourcedId": _sourced_id("enrollments", "class_id", "role", "user_id"), "classSourcedId": class_id, "schoolSourcedId": org,
                                      "userSourcedId": user_id, "role": "role"}),
    }
    for file, (df, fields) in files.items():
        columns = [(F.col(f) if isinstance(f, str) else f).cast("string").alias(name) for name, f in fields.items()]
        # A write by district needs sorted rows. Sorted here, they don't hold the long IDs yet; Spark sorts again where a district could be null.
        ordered = df.withColumn("district_code", F.coalesce("district_code", F.lit(""))).sortWithinPartitions("district_code")
        ordered.select("district_code", *columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy("district_code").csv(f"{folder}/{file}.csv")
    aside = every_class.where(~has_school).select("district_code", "class_id", F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("role"))
    aside.union(enrolled.where(~resolved).select(*aside.columns)).write.mode("overwrite").parquet(f"{folder}/quarantine")

    records = []
    for file, df in (("users", users), ("classes", classes), ("orgs", orgs), ("enrollments", enrollments)):
        used = {"users": ("user_id", "role"), "classes": ("class_id", "school_id"), "orgs": ("school_id",), "enrollments": ("class_id", "user_id", "role", "school_id")}[file]
        records.append(df.select("district_code", F.lit(file).alias("file"), *[(F.col(c) if c in used else F.lit(None).cast("string")).alias(c) for c in RECORD[2:]],
                                 files[file][1]["sourcedId"].alias("sourced_id")))
    return reduce(DataFrame.union, records)


def oneroster_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Users, classes, organisations and enrollments of the OneRoster export of every district."""
    return export_oneroster(spark, root, folder or new_work_dir(spark, "oneroster"))


def keyed_hash(secret: str, text: Column) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal digits: without ``secret`` nobody can compute it."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        raise ValueError(f"the secret is longer than {HASH_BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(HASH_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def without_personal_data(lines: DataFrame, secret: str) -> DataFrame:
    """``lines`` with invented IDs for people, and x and 0 for letters and digits of names, addresses and birth dates.

    Within a district, IDs that are equal without surrounding white space stay equal, in all
    columns and tables.  White space, blank values and nulls stay.
    """
    def invented(name: str) -> Column:
        known = strip(name)
        new = F.substring(keyed_hash(secret, F.concat(F.length("district_code").cast("string"), F.lit(":"), "district_code", known)), 1, 32)
        return F.when(known != "", F.replace(F.col(name), known, new)).otherwise(F.col(name))

    def masked(name: str) -> Column:
        return F.regexp_replace(F.regexp_replace(name, r"\p{L}", "x"), r"\p{Nd}", "0")

    return lines.select(*[(invented(c) if c in PERSON_IDS else masked(c) if c in PERSONAL else F.col(c)).alias(c) for c in lines.columns])


def deidentified_copy(spark: SparkSession, root: str, secret: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the role tables without personal data to ``folder`` and return their lines.

    The same ``secret`` gives the same invented IDs; by default it is a new one that nobody keeps.
    """
    secret, folder = secret or secrets.token_hex(16), folder or new_work_dir(spark, "deidentified")
    copies = []
    for role in ROLES:
        lines = read_landing(spark, root).table(role)
        without_personal_data(lines, secret).write.mode("overwrite").parquet(f"{folder}/{role}.parquet")
        copy = spark.read.schema(lines.schema).parquet(f"{folder}/{role}.parquet")
        ids, fields = ([F.col(c) for c in columns] for columns in (
            [c for c in PERSON_IDS if c in copy.columns], [c for c in ROLE_COLUMNS[role] if c not in PERSON_IDS]))
        copies.append(copy.select(F.lit(role).alias("table_name"), "line_id", "district_code", F.array(*ids).cast("array<string>").alias("ids"), F.array(*fields).alias("fields")))
    return reduce(DataFrame.union, copies)
