"""Binding delivered files to source roles, and checking them.

A file-delivering district's profile names one file per role.  The role's
file is the district's file of exactly that name; when a name was delivered
more than once, the latest delivery replaces the earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.relational import first_by
from rollcall.profiles import ROLES, builtin_profiles, source_column, student_key_column
from rollcall.sources.files import NULL_TOKENS, ParsedFiles, delimited_values, parse_files, role_table
from rollcall.sources.landing import ROLE_COLUMNS, Sources, empty_role, read_table

# Columns whose absence changes a rule (session keys, enrolment status); a
# file without them keeps them absent instead of gaining a null column.
PRESENCE_SENSITIVE = {"term", "semester", "day", "period", "enrolment_status", "withdraw_date"}


def expected_files(spark: SparkSession, districts: DataFrame, profiles: dict | None = None) -> DataFrame:
    """district_code, role, file_name for every file-delivering district and role."""
    profiles = profiles or builtin_profiles()
    rows = [(name, role, p["files"][role]) for name, p in profiles.items() for role in ROLES]
    names = spark.createDataFrame(rows, "profile string, role string, file_name string")
    d = districts.where(F.col("delivery") == F.lit("files")).select("district_code", "profile")
    return d.join(F.broadcast(names), "profile").select("district_code", "role", "file_name")


def latest_files(files: DataFrame) -> DataFrame:
    """district_code, file_name, file_id of the latest delivery of each file name."""
    f = files.select("district_code", "file_name", "file_id", "received_at")
    f = f.withColumn("_neg_received", -F.col("received_at").cast("double")).withColumn("_neg_id", -F.col("file_id"))
    return first_by(f, ["district_code", "file_name"], ["_neg_received", "_neg_id"], ["file_id"])


def bound_files(spark: SparkSession, root: str, profiles: dict | None = None) -> DataFrame:
    """district_code, role, file_name, file_id (null when the district has no such file)."""
    districts = read_table(spark, root, "districts")
    files = read_table(spark, root, "extract_files")
    exp = expected_files(spark, districts, profiles)
    return exp.join(latest_files(files), ["district_code", "file_name"], "left").select(
        "district_code", "role", "file_name", "file_id")


def _parse_bound(spark: SparkSession, root: str, bound: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> ParsedFiles:
    files = read_table(spark, root, "extract_files")
    ids = bound.where(F.col("file_id").isNotNull()).select("file_id").distinct()
    return parse_files(spark, files.join(ids, "file_id", "left_semi"), null_tokens)


def file_stats(parsed: ParsedFiles) -> DataFrame:
    """file_id, records (data records incl. dropped), kept, bad_records, header_ok, first_ok."""
    r = parsed.records
    data = F.col("record_no") > 0
    stats = r.groupBy("file_id").agg(
        F.sum(F.when(data, 1).otherwise(0)).cast("long").alias("records"),
        F.sum(F.when(data & F.col("kept"), 1).otherwise(0)).cast("long").alias("kept"),
        F.sum(F.when(data & (F.col("n_fields") != F.col("n_header")), 1).otherwise(0)).cast("long").alias("bad_records"),
        F.max(F.when(F.col("record_no") == 1, F.col("n_fields") <= F.col("n_header"))).alias("first_ok"),
    )
    named = parsed.headers.groupBy("file_id").agg(F.max(F.col("name") != F.lit("")).alias("header_ok"))
    return stats.join(named, "file_id", "left")


def load_sources_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Each file-delivering district's role files, with their kept record counts."""
    bound = bound_files(spark, root)
    parsed = _parse_bound(spark, root, bound)
    stats = file_stats(parsed)
    out = bound.join(stats, "file_id", "left")
    records = F.coalesce(F.col("kept"), F.lit(0)).cast("long")
    return out.select("district_code", "role", "file_name", "file_id", records.alias("records"),
                      (records == 0).alias("empty"))


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each expected file: present, readable, record and bad-record counts."""
    bound = bound_files(spark, root)
    parsed = _parse_bound(spark, root, bound)
    stats = file_stats(parsed)
    out = bound.join(stats, "file_id", "left")
    present = F.col("file_id").isNotNull()
    readable = present & F.coalesce(F.col("header_ok"), F.lit(False)) & F.coalesce(F.col("first_ok"), F.lit(True))
    return out.select(
        "district_code", "role", "file_name", present.alias("present"), readable.alias("readable"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("bad_records"), F.lit(0)).cast("long").alias("bad_records"))


def delivery_column_check(spark: SparkSession, root: str, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Each expected column of each delivered file: present, filled values, and values that null tokens blank out.

    Empty fields count as neither filled nor blanked.  A column name that a header
    repeats means its first column.
    """
    profiles = builtin_profiles()
    surnames = {"last_name", "surname"}  # a profile reads contacts' surnames from one of these
    rows = [(name, role, column.replace("_", " ")) for name, p in profiles.items() for role in ROLES for column in ROLE_COLUMNS[role]
            if role != "emergency_contacts" or column not in surnames - {source_column(p["mappings"]["Family"]["Last Name"])}]
    columns = spark.createDataFrame(rows, "profile string, role string, column_name string")
    bound = bound_files(spark, root)
    expected = bound.join(read_table(spark, root, "districts").select("district_code", "profile"), "district_code").join(
        columns, ["profile", "role"])
    parsed = _parse_bound(spark, root, bound, null_tokens=())
    first = parsed.headers.groupBy("file_id", F.col("name").alias("column_name")).agg(F.min("column_no").alias("column_no"))
    token = F.col("value").isin(*null_tokens)
    counts = delimited_values(parsed).where("value <> ''").groupBy("file_id", "column_no").agg(
        F.count_if(~token).alias("filled"), F.count_if(token).alias("blanked"))
    return expected.join(first, ["file_id", "column_name"], "left").join(counts, ["file_id", "column_no"], "left").select(
        "district_code", "role", "column_name", F.col("column_no").isNotNull().alias("present"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("filled", "blanked")])


def conform(df: DataFrame, role: str) -> DataFrame:
    """Add the role's expected columns a file lacks, as nulls (except presence-sensitive ones)."""
    missing = [c for c in ROLE_COLUMNS[role] if c not in df.columns and c not in PRESENCE_SENSITIVE]
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def required_columns(profile: dict) -> dict[str, set[str]]:
    """Columns without which a role's file would lose enrollments or classes."""
    key = student_key_column(profile)
    return {
        "student_demographic": {key, "grade", "teacher_name"},
        "student_schedule": {key, "grade"},
        "class_info": {"course_code"},
    }


def check_columns(df: DataFrame, role: str, required: set[str]) -> None:
    """Raise an error that names the role and the required columns its file lacks."""
    missing = sorted(required - set(df.columns))
    if missing:
        raise ValueError(f"the {role} file lacks required column(s): {', '.join(missing)}")


def sources_from_files(spark: SparkSession, root: str, district_code: str, profiles: dict | None = None) -> Sources:
    """The six role tables of one file-delivering district, parsed from its delivered files.

    A role without a file is an empty table; a file that lacks a required
    column is an error.  Header names are collected per
    file (a handful of short strings) to name the columns.
    """
    districts = read_table(spark, root, "districts").where(F.col("district_code") == F.lit(district_code))
    bound = bound_files(spark, root, profiles).where(F.col("district_code") == F.lit(district_code))
    parsed = _parse_bound(spark, root, bound)
    binding = {r.role: r.file_id for r in bound.select("role", "file_id").collect()}
    header_rows = parsed.headers.select("file_id", "column_no", "name").collect()
    names: dict[int, list[str]] = {}
    for r in sorted(header_rows, key=lambda x: (x.file_id, x.column_no)):
        names.setdefault(r.file_id, []).append(r.name)
    profile = districts.select("profile").first()
    required = required_columns((profiles or builtin_profiles())[profile["profile"]]) if profile else {}
    tables = {}
    for role in ROLES:
        fid = binding.get(role)
        if fid is None or fid not in names:
            tables[role] = empty_role(spark, role)
        else:
            table = role_table(parsed, fid, names[fid], district_code)
            check_columns(table, role, required.get(role, set()))
            tables[role] = conform(table, role)
    return Sources(districts=districts, tables=tables, roster=None)
