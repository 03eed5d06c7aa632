"""The roster conversion as one lazily built Spark plan.

``Roster`` holds the role tables of any number of districts and exposes every
intermediate and output table of the conversion as a DataFrame.  Nothing runs
until an action, except that two tables which several parts of a plan share are
written to the checkpoint folder while planning: the per-district parameters and
the blends.  Spark then knows their real size and chooses each join by it.

Lines of all districts are processed together.  Each district's profile and
school year arrive through a per-district parameter table, and every grouping or join key
starts with ``district_code`` so districts never mix.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.grades import grade_to_ceds
from rollcall.functions.rules import (
    UNKNOWN_COURSE,
    blend_id,
    blend_name,
    class_name,
    homeroom_class_id,
    homeroom_name,
    session_key,
)
from rollcall.functions.text import blank_to_null, strip
from rollcall.operators.mapping import MappingContext, apply_field_maps_by_profile
from rollcall.operators.relational import distinct_lines, first_by, first_by_with_order, lookup_first
from rollcall.profiles import (
    DISTRICT74_EMAIL_DOMAIN,
    ENTITY_COLUMNS,
    builtin_profiles,
    class_grade_column,
    class_school_column,
    section_column,
    source_column,
    staff_key_column,
    student_column,
    student_key_column,
)
from rollcall.session import shuffle_partitions, written
from rollcall.sources.landing import Sources, read_landing

DEFAULT_PROFILE = "standard"

# Enrollment branches, in the order in which duplicates are resolved.
ENROLLMENT_BRANCHES = ("homeroom_student", "homeroom_teacher", "subject_student", "blend_teacher", "other_teacher")

PART_LINES = 500_000  # schedule lines whose enrollments one task sorts


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _branch_no(name: str) -> int:
    return ENROLLMENT_BRANCHES.index(name)


def parse_year_prefix(text: Column) -> Column:
    """Integer read from the first four characters; null when they are not one.

    Surrounding white space is allowed, as are a sign and single underscores
    between digits.
    """
    head = strip(F.substring(text, 1, 4))
    ok = head.rlike(r"^[+-]?[0-9](?:_?[0-9])*$")
    return F.when(ok, F.regexp_replace(head, "_", "").try_cast("int"))


def clock_year(as_of: Column) -> Column:
    """The school year running on a date: its year from August on, else the year before."""
    return F.when(F.month(as_of) >= 8, F.year(as_of)).otherwise(F.year(as_of) - 1).cast("int")


class Roster:
    """All tables of the conversion for the lines in ``sources``."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        as_of: _dt.date | str | None = None,
        email_domain: str = DISTRICT74_EMAIL_DOMAIN,
        profiles: dict[str, dict] | None = None,
        keys_by_district: bool = False,
    ):
        """``keys_by_district`` makes class IDs and enrollment keys unique per
        district rather than overall, so that in a run over many districts one
        district's lines can never displace another's rows."""
        self.spark = spark
        self.src = sources
        self.as_of = as_of
        self.keys_by_district = keys_by_district
        self.profiles = profiles or builtin_profiles(email_domain)
        if DEFAULT_PROFILE not in self.profiles:
            raise ValueError(f"profiles must include {DEFAULT_PROFILE!r}")

    @classmethod
    def open(cls, spark: SparkSession, root: str, **kwargs) -> "Roster":
        return cls(spark, read_landing(spark, root), **kwargs)

    # ------------------------------------------------------------------ inputs

    def table(self, role: str) -> DataFrame:
        """A role's lines, with what classes and enrollments need taken from the columns that the profiles name."""
        df = self.src.tables[role]
        keys = {"teacher_id": staff_key_column} if role != "course_info" and role != "emergency_contacts" else {}
        if role == "student_schedule":
            keys |= {"master_timetable_id": section_column, "grade": class_grade_column, "school_number": class_school_column}
        if role == "student_demographic":
            keys |= {c: partial(student_column, field=f, default=c) for c, f in
                     (("grade", "Grade"), ("homeroom", "Homeroom"), ("school_number", "SchoolCode"))}
        for column, named in keys.items():
            sources = {named(p) for p in self.profiles.values()}
            if len(sources) > 1:
                raise ValueError(f"the profiles of one run take {column} from different columns: {sorted(sources)}")
            (source,) = sources
            if source == column:
                continue
            if source not in df.columns:
                raise ValueError(f"{role} lacks the column {source}, which the profile names")
            df = df.withColumn(column, _c(source))
        return df

    def only_districts_with(self, df: DataFrame, count_col: str) -> DataFrame:
        """Rows of ``df`` whose district has lines of the kind counted in ``params.count_col``."""
        return df.join(self.params.where(F.col(count_col) > 0).select("district_code"), "district_code", "left_semi")

    def written(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` once as Parquet to a fresh folder under the checkpoint root and read it back.

        For tables that several parts of one plan consume: they are computed a
        single time, their lineage is cut, and the optimizer sees their size.
        """
        return written(df, purpose)

    def lines(self, role: str) -> DataFrame:
        """Distinct lines of a role table: re-delivered copies counted once."""
        return distinct_lines(self.table(role))

    # ------------------------------------------------------- per-district params

    def _as_of(self) -> Column:
        if self.as_of is None:
            return F.current_date()
        return F.lit(str(self.as_of)).cast("date")

    @cached_property
    def district_facts(self) -> DataFrame:
        """Per district, from one pass over the schedule and one over the courses.

        district_code, _y (year read from the first non-null school year),
        schedule_lines, subject_lines, course_lines.
        """
        sched = self.table("student_schedule")
        if self._homeroom_needs_profile:
            sched = self.with_profile_only(sched)
        subject = ~self.homeroom_test(grade_to_ceds("grade")) & (strip("master_timetable_id") != F.lit(""))
        # Numbers only, so that Spark aggregates by hashing; text would make it sort the schedule.
        first_year = F.min_by(parse_year_prefix(F.col("school_year")), F.when(F.col("school_year").isNotNull(), F.col("line_id")))
        facts = sched.groupBy("district_code").agg(
            first_year.alias("_y"),
            F.count(F.lit(1)).alias("schedule_lines"),
            F.sum(F.when(subject, 1).otherwise(0)).alias("subject_lines"),
        )
        courses = self.table("course_info").groupBy("district_code").agg(F.count(F.lit(1)).alias("course_lines"))
        return facts.join(courses, "district_code", "full_outer")

    @cached_property
    def school_years(self) -> DataFrame:
        """district_code, year, source: the year from the first schedule line, else the clock."""
        return self.params.select("district_code", "year", "source")

    def _date_rule(self, target: str, year: Column) -> Column:
        expr = None
        for name, prof in self.profiles.items():
            rule = prof["mappings"]["Classes"].get(target) or {}
            if rule.get("use_academic_year"):
                v = F.concat(year.cast("string"), F.lit("-08-25")) if target == "Start Date" else F.concat(
                    (year + 1).cast("string"), F.lit("-07-25"))
            elif "value" in rule:
                v = F.lit(rule["value"]).cast("string")
            else:
                v = F.lit(None).cast("string")
            if name == DEFAULT_PROFILE:
                default = v
                continue
            cond = F.col("profile") == F.lit(name)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        return default if expr is None else expr.otherwise(default)

    @cached_property
    def params(self) -> DataFrame:
        """One row per district: profile, delivery, year, year source, class dates and line counts.

        Computed once and written, as most tables of the conversion use it.
        """
        d = self.src.districts.select("district_code", "profile", "delivery").join(
            self.district_facts, "district_code", "left")
        year = F.coalesce(F.col("_y"), clock_year(self._as_of())).cast("int")
        source = F.when(F.col("_y").isNotNull(), F.lit("schedule")).otherwise(F.lit("clock"))
        d = d.select("district_code", "profile", "delivery", year.alias("year"), source.alias("source"),
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ("schedule_lines", "subject_lines", "course_lines")])
        d = d.select("*", self._date_rule("Start Date", F.col("year")).alias("start_date"),
                     self._date_rule("End Date", F.col("year")).alias("end_date"))
        return self.written(d, "districts")

    def with_profile_only(self, df: DataFrame) -> DataFrame:
        p = self.src.districts.select("district_code", "profile")
        return df.join(p, "district_code", "left")

    def with_params(self, df: DataFrame, cols=("profile", "year")) -> DataFrame:
        """Join per-district parameters; profile and delivery alone come straight from ``districts``."""
        if set(cols) <= {"profile", "delivery"}:
            p = self.src.districts.select("district_code", *cols)
        else:
            p = self.params.select("district_code", *cols)
        return df.join(p, "district_code", "left")

    def profile_choice(self, per_profile: dict[str, Column]) -> Column:
        """CASE on the row's profile over per-profile expressions (standard by default)."""
        expr = None
        for name, value in per_profile.items():
            if name == DEFAULT_PROFILE:
                continue
            cond = F.col("profile") == F.lit(name)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        default = per_profile[DEFAULT_PROFILE]
        return default if expr is None else expr.otherwise(default)

    def student_key(self, role: str, columns: list[str]) -> Column:
        """The enrollment user ID of a student line in ``role``, per profile (student id or student number)."""
        per = {}
        for name, prof in self.profiles.items():
            c = student_key_column(prof)
            if c not in columns:
                raise ValueError(f"{role} lacks the column {c}, which the profile names")
            per[name] = _c(c)
        return self.profile_choice(per)

    def homeroom_test(self, code: Column) -> Column:
        lists = {name: tuple(p["homeroom_grades"]) for name, p in self.profiles.items()}
        if len(set(lists.values())) == 1:
            return F.coalesce(code.isin(*lists[DEFAULT_PROFILE]), F.lit(False))
        return F.coalesce(self.profile_choice({n: code.isin(*g) for n, g in lists.items()}), F.lit(False))

    @property
    def _homeroom_needs_profile(self) -> bool:
        return len({tuple(p["homeroom_grades"]) for p in self.profiles.values()}) > 1

    # ------------------------------------------------------------ people tables

    def _map_entity(self, df: DataFrame, entity: str, keep: list[str]) -> DataFrame:
        field_maps = {n: p["mappings"][entity] for n, p in self.profiles.items()}
        rename = dict(ENTITY_COLUMNS[entity])
        rules = [rule for fields in field_maps.values() for rule in fields.values() if isinstance(rule, dict)]
        context, params = MappingContext(), ["profile"]
        if any(rule.get("use_academic_year") or rule.get("append_year_to_id") for rule in rules):
            year = F.col("year")
            context = MappingContext(year, F.concat(year.cast("string"), F.lit("-08-25")), F.concat((year + 1).cast("string"), F.lit("-07-25")))
            params.append("year")
        df = self.with_params(df, params)
        return apply_field_maps_by_profile(
            df, entity, field_maps, F.col("profile"), DEFAULT_PROFILE, context, keep=keep, rename=rename)

    def entity_columns(self, entity: str) -> list[tuple[str, str]]:
        """(field, DataFrame column) of an entity in the order written; fields that a profile adds keep their name."""
        known = dict(ENTITY_COLUMNS[entity])
        if entity in ("Classes", "Enrollments"):
            return list(known.items())
        return [(field, known.get(field, field)) for field in self.profiles[DEFAULT_PROFILE]["mappings"][entity]]

    @cached_property
    def students(self) -> DataFrame:
        return self._map_entity(distinct_lines(self.src.tables["student_demographic"]), "Students", ["line_id", "district_code"])

    @cached_property
    def student_rows(self) -> DataFrame:
        """``students`` with re-delivered copies, for consumers that group by user and so count them once."""
        return self._map_entity(self.src.tables["student_demographic"], "Students", ["line_id", "district_code"])

    @cached_property
    def staff(self) -> DataFrame:
        df = self.lines("staff_info")
        named = {source_column(rule) for p in self.profiles.values() for rule in p["mappings"]["Staff"].values() if isinstance(rule, str)}
        if "staff_sourceid" in named and (second := self.src.roster_table()) is not None:
            keys = ["district_code", "teacher_id"]
            df = lookup_first(df, second, [_c(k) for k in keys], keys, ["line_id"], ["staff_sourceid"])
        return self._map_entity(df, "Staff", ["line_id", "district_code"])

    @cached_property
    def family(self) -> DataFrame:
        return self._map_entity(self.lines("emergency_contacts"), "Family", ["line_id", "district_code"])

    # --------------------------------------------------------------- homerooms

    @cached_property
    def homeroom_lines(self) -> DataFrame:
        """Demographic lines in a homeroom grade, of districts that have schedule lines.

        Not deduplicated: every consumer either groups or keeps the first row.
        """
        d = self.with_params(self.table("student_demographic"), ("profile", "year", "schedule_lines")).where("schedule_lines > 0")
        code = grade_to_ceds("grade")
        return d.select(
            "line_id", "district_code", "profile", "year", "school_number", "homeroom", "teacher_id",
            "teacher_name", self.student_key("student_demographic", d.columns).alias("student_key"), code.alias("grade_code"),
        ).where(self.homeroom_test(F.col("grade_code")))

    @cached_property
    def homeroom_groups(self) -> DataFrame:
        """First line per district, school and homeroom (nulls equal), and its line count."""
        hl = self.homeroom_lines
        keys = ["district_code", "school_number", "homeroom"]
        first = F.min(F.struct("line_id", "grade_code", "teacher_id", "teacher_name", "year")).alias("_f")
        g = hl.groupBy(*keys).agg(first, F.countDistinct("line_id").alias("students"))
        return g.select(
            *keys,
            F.col("_f.line_id").alias("line_id"),
            F.col("_f.grade_code").alias("grade_code"),
            blank_to_null(F.col("_f.teacher_id")).alias("teacher_id"),
            F.col("_f.teacher_name").alias("teacher_name"),
            F.col("_f.year").alias("year"),
            "students",
        )

    @cached_property
    def homeroom_classes(self) -> DataFrame:
        g = self.with_params(self.homeroom_groups.drop("year"), ("year", "start_date", "end_date"))
        y = F.col("year")
        return g.select(
            "district_code",
            homeroom_class_id("school_number", "homeroom", y).alias("class_id"),
            homeroom_name("homeroom", "teacher_name", y).alias("name"),
            F.col("grade_code").alias("grade"),
            F.col("school_number").alias("school_id"),
            "start_date",
            "end_date",
            "line_id",
            "teacher_id",
        )

    @cached_property
    def homeroom_student_rows(self) -> DataFrame:
        hl = self.homeroom_lines
        return hl.select(
            "district_code",
            homeroom_class_id("school_number", "homeroom", F.col("year")).alias("class_id"),
            F.col("student_key").alias("user_id"),
            F.lit("student").alias("role"),
            F.col("school_number").alias("school_id"),
            "line_id",
            F.lit(_branch_no("homeroom_student")).alias("_branch"),
        )

    @cached_property
    def homeroom_teacher_rows(self) -> DataFrame:
        return self.homeroom_classes.where(F.col("teacher_id").isNotNull()).select(
            "district_code", "class_id", F.col("teacher_id").alias("user_id"), F.lit("teacher").alias("role"),
            "school_id", "line_id", F.lit(_branch_no("homeroom_teacher")).alias("_branch"))

    # ------------------------------------------------------ sections and blends

    @cached_property
    def section_grades(self) -> DataFrame:
        """district_code, section, grade, first_line: of a section's distinct raw grades, the one first seen last, and where."""
        s = self.table("student_schedule").select(
            "district_code", strip("master_timetable_id").alias("section"), "grade", "line_id")
        s = s.where(F.col("grade").isNotNull() & (F.col("section") != F.lit("")))
        firsts = s.groupBy("district_code", "section", "grade").agg(F.min("line_id").alias("first_line"))
        return firsts.groupBy("district_code", "section").agg(
            F.max_by("grade", "first_line").alias("grade"), F.max("first_line").alias("first_line"))

    @cached_property
    def course_titles(self) -> DataFrame:
        """district_code, course_code, title: the first non-null title per code, any school."""
        c = self.table("course_info").where(F.col("course_code").isNotNull() & F.col("title").isNotNull())
        return first_by(c, ["district_code", "course_code"], ["line_id"], ["title"])

    @cached_property
    def class_lines(self) -> DataFrame:
        """Class-information lines with stripped keys, session key and blend ID."""
        ci = self.table("class_info")
        ci = self.with_params(ci, ("year", "schedule_lines", "course_lines"))
        key = session_key(ci.columns)
        return ci.select(
            "line_id", "district_code", "school_number",
            strip("teacher_id").alias("teacher_id"), "teacher_name",
            strip("master_timetable_id").alias("section"), "course_code",
            key.alias("session_key"), blend_id(key, F.col("year")).alias("blend_id"), "year", "schedule_lines", "course_lines",
        )

    @cached_property
    def class_line_attrs(self) -> DataFrame:
        """Each class-information line with its section's raw grade and its course's title."""
        cl = self.class_lines
        sg = self.section_grades.select("district_code", "section", F.col("grade").alias("section_grade"))
        ct = self.course_titles.withColumnRenamed("title", "course_title")
        out = cl.join(sg, ["district_code", "section"], "left").join(ct, ["district_code", "course_code"], "left")
        return out.withColumn("title", F.coalesce(F.col("course_title"), F.lit(UNKNOWN_COURSE))).drop("course_title")

    @cached_property
    def blend_candidates(self) -> DataFrame:
        """Class-information lines of districts that have class information, schedule and course lines."""
        cla = self.class_line_attrs.where("schedule_lines > 0 AND course_lines > 0")
        return cla.withColumn("grade_code", F.when(F.col("section_grade").isNotNull(), grade_to_ceds("section_grade")))

    @cached_property
    def blends(self) -> DataFrame:
        """The blended classes, computed once and written to the shared checkpoint folder.

        Blends feed class IDs, class names and teacher enrollments.  Writing
        them once as Parquet (a fresh folder under ``spark.checkpoint.dir``)
        computes them a single time, cuts their lineage, survives executor loss
        and gives the optimizer their real (small) size.
        """
        return self.written(self.blends_plan, "blends")

    @cached_property
    def blends_plan(self) -> DataFrame:
        """Sessions that hold sections of at least two grade codes: the blended classes."""
        g = self.blend_candidates.groupBy("district_code", "session_key").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.collect_set("grade_code").alias("grade_set"),
            F.collect_set("section").alias("section_set"),
            F.collect_set("title").alias("title_set"),
            F.min(F.struct("line_id", "school_number", "teacher_name", "blend_id", "year")).alias("_f"),
        )
        g = g.where((F.col("n_lines") >= 2) & (F.size("grade_set") >= 2))
        grades = F.array_join(F.array_sort("grade_set"), "/")
        titles = F.array_join(F.array_sort("title_set"), " / ")
        return g.select(
            "district_code",
            F.col("_f.blend_id").alias("blend_id"),
            "session_key",
            F.col("_f.school_number").alias("school_id"),
            F.array_sort("section_set").alias("sections"),
            grades.alias("grades"),
            titles.alias("titles"),
            blend_name(F.col("_f.teacher_name"), titles, grades, F.col("_f.year")).alias("name"),
        )

    @cached_property
    def blend_members(self) -> DataFrame:
        """district_code, blend_id, session_key, section: every member section of every blend."""
        return self.blends.select(
            "district_code", "blend_id", "session_key", F.explode("sections").alias("section"))

    @cached_property
    def section_blend(self) -> DataFrame:
        """district_code, section, blend_id: the member blend with the greatest session key."""
        return self.blend_members.groupBy("district_code", "section").agg(
            F.max_by("blend_id", "session_key").alias("blend_id"))

    @cached_property
    def blend_teachers(self) -> DataFrame:
        """district_code, blend_id, teacher_id: teachers on any class line of any member section."""
        cl = self.class_lines.where(F.col("teacher_id") != F.lit("")).select("district_code", "section", "teacher_id")
        return self.blend_members.join(cl, ["district_code", "section"]).select(
            "district_code", "blend_id", "teacher_id").distinct()

    # ---------------------------------------------------------------- subjects

    @cached_property
    def subject_rows(self) -> DataFrame:
        """Schedule lines outside homeroom grades with a non-blank section, with their class ID.

        Not deduplicated: re-delivered copies do not change any first-row pick
        or keyed result built on them.
        """
        s = self.with_params(self.table("student_schedule"), ("profile", "year"))
        code = grade_to_ceds("grade")
        s = s.select(
            "line_id", "district_code", "profile", "year", "school_number",
            self.student_key("student_schedule", s.columns).alias("student_key"), "grade", code.alias("grade_code"),
            strip("master_timetable_id").alias("section"), "district_course_code",
            strip("teacher_id").alias("teacher_id"), "section_letter",
        )
        s = s.where(~self.homeroom_test(F.col("grade_code")) & (F.col("section") != F.lit("")))
        sb = self.section_blend
        s = s.join(sb, ["district_code", "section"], "left")
        return s.select(
            "*",
            F.coalesce(F.col("blend_id"), F.concat("section", F.lit("_"), F.col("year").cast("string"))).alias("class_id"),
            F.col("blend_id").isNotNull().alias("is_blend"),
        ).drop("blend_id")

    def _first_subject_row_per_class(self) -> DataFrame:
        """Pre-aggregate to one row per section, then one per class: the first subject row of each class."""
        s = self.table("student_schedule")
        code = grade_to_ceds("grade")
        s = s.select(
            "line_id", "district_code", "school_number", code.alias("grade_code"),
            strip("master_timetable_id").alias("section"), "district_course_code",
            strip("teacher_id").alias("teacher_id"), "section_letter",
        )
        if self._homeroom_needs_profile:
            s = self.with_params(s, ("profile",))
        s = s.where(~self.homeroom_test(F.col("grade_code")) & (F.col("section") != F.lit("")))
        vals = ["school_number", "grade_code", "district_course_code", "teacher_id", "section_letter"]
        per_section = first_by_with_order(s, ["district_code", "section"], ["line_id"], vals)
        per_section = self.with_params(per_section, ("year", "start_date", "end_date"))
        sb = self.section_blend
        per_section = per_section.join(sb, ["district_code", "section"], "left").select(
            "*",
            F.coalesce(F.col("blend_id"), F.concat("section", F.lit("_"), F.col("year").cast("string"))).alias("class_id"),
            F.col("blend_id").isNotNull().alias("is_blend"),
        )
        return first_by_with_order(
            per_section, ["district_code", "class_id"], ["line_id"],
            vals + ["section", "is_blend", "year", "start_date", "end_date"])

    @cached_property
    def schedule_staff_names(self) -> DataFrame:
        """district_code, teacher_id (stripped), last_name of the teacher's first staff line."""
        st = self.table("staff_info").select(
            "district_code", strip("teacher_id").alias("teacher_id"), "last_name", "line_id")
        st = st.where(F.col("teacher_id") != F.lit(""))
        return first_by(st, ["district_code", "teacher_id"], ["line_id"], ["last_name"])

    @cached_property
    def schedule_course_titles(self) -> DataFrame:
        """district_code, school_number, course_code, title of the first course line of that school and code."""
        c = self.table("course_info").select("district_code", "school_number", "course_code", "title", "line_id")
        return first_by(c, ["district_code", "school_number", "course_code"], ["line_id"], ["title"])

    def with_schedule_lookups(self, df: DataFrame) -> DataFrame:
        """Add ``_last`` (teacher's last name) and ``_title`` (course title of the school) to schedule rows.

        Both lookup tables are first reduced to one row per key, so rows are
        never repeated.
        """
        staff = self.schedule_staff_names.select(
            F.col("district_code").alias("_sd"), F.col("teacher_id").alias("_st"), F.col("last_name").alias("_last"))
        course = self.schedule_course_titles.select(
            F.col("district_code").alias("_cd"), F.col("school_number").alias("_cs"),
            F.col("course_code").alias("_cc"), F.col("title").alias("_title"))
        x = df.join(staff, (F.col("district_code") == F.col("_sd")) & (F.col("teacher_id") == F.col("_st")), "left")
        x = x.join(course, (F.col("district_code") == F.col("_cd")) & F.col("school_number").eqNullSafe(F.col("_cs"))
                   & F.col("district_course_code").eqNullSafe(F.col("_cc")), "left")
        return x.drop("_sd", "_st", "_cd", "_cs", "_cc")

    @cached_property
    def subject_classes(self) -> DataFrame:
        x = self.with_schedule_lookups(self._first_subject_row_per_class())
        blends = self.blends.select(
            F.col("district_code").alias("_bd"), F.col("blend_id").alias("_bid"), F.col("name").alias("_blend_name"))
        x = x.join(blends, (F.col("district_code") == F.col("_bd")) & (F.col("class_id") == F.col("_bid")), "left")
        section_name = class_name(F.col("_last"), F.col("_title"), F.col("section_letter"), F.col("year"))
        return x.select(
            "district_code", "class_id",
            F.when(F.col("is_blend"), F.col("_blend_name")).otherwise(section_name).alias("name"),
            F.when(F.col("is_blend"), F.lit("")).otherwise(F.col("grade_code")).alias("grade"),
            F.col("school_number").alias("school_id"),
            "start_date", "end_date", "line_id", "is_blend",
        )

    @cached_property
    def subject_people_rows(self) -> DataFrame:
        """Subject students and section teachers from one pass over the subject rows.

        Each row gives its student (branch subject_student) and, when its class
        is not a blend and its stripped teacher is not blank, its teacher
        (branch other_teacher).
        """
        s = self.subject_rows
        student = F.struct(F.lit(_branch_no("subject_student")).alias("_branch"),
                           F.col("student_key").alias("user_id"), F.lit("student").alias("role"))
        has_teacher = ~F.col("is_blend") & (F.coalesce(F.col("teacher_id"), F.lit("")) != F.lit(""))
        teacher = F.when(has_teacher, F.struct(F.lit(_branch_no("other_teacher")).alias("_branch"),
                                               F.col("teacher_id").alias("user_id"), F.lit("teacher").alias("role")))
        e = s.select("district_code", "class_id", "school_number", "line_id",
                     F.explode(F.array(student, teacher)).alias("_e")).where(F.col("_e").isNotNull())
        return e.select("district_code", "class_id", F.col("_e.user_id").alias("user_id"),
                        F.col("_e.role").alias("role"), F.col("school_number").alias("school_id"), "line_id",
                        F.col("_e._branch").alias("_branch"))

    @cached_property
    def blend_teacher_rows(self) -> DataFrame:
        """One teacher enrollment per blend and co-teacher, for districts with any subject row."""
        b = self.blends.select("district_code", "blend_id", "school_id")
        b = self.only_districts_with(b, "subject_lines")
        return b.join(self.blend_teachers, ["district_code", "blend_id"]).select(
            "district_code", F.col("blend_id").alias("class_id"), F.col("teacher_id").alias("user_id"),
            F.lit("teacher").alias("role"), "school_id", F.lit(0).cast("long").alias("line_id"),
            F.lit(_branch_no("blend_teacher")).alias("_branch"))

    # ------------------------------------------------------------------ unions

    @cached_property
    def enrollment_parts(self) -> int:
        """In how many parts enrollments are sorted: more for more schedule lines, so that a part stays small."""
        lines = self.params.agg(F.sum("schedule_lines")).first()[0] or 0
        return max(shuffle_partitions(self.spark), -(-lines // PART_LINES))

    def _enrollment_union(self, branches: list[DataFrame], parts: int | None = None, together: Sequence[str] = ("class_id", "user_id", "role")) -> DataFrame:
        """Keep the first row per (class_id, user_id, role) by branch, then line_id.

        Rows equal in ``together``, some of the key's columns, end up in one of the ``parts``,
        by default as many as the session's shuffle has.
        """
        cols = ["district_code", "class_id", "user_id", "role", "school_id", "line_id", "_branch"]
        union = branches[0].select(*cols)
        for b in branches[1:]:
            union = union.unionByName(b.select(*cols))
        keys = ["class_id", "user_id", "role"]
        # Few rows share a key, so combining them before the shuffle would only sort each part of the schedule in memory.
        union = union.repartition(parts or shuffle_partitions(self.spark), *together)
        if self.keys_by_district:
            out = first_by_with_order(union, ["district_code", *keys], ["_branch", "line_id"], ["school_id"])
        else:
            out = first_by_with_order(union, keys, ["_branch", "line_id"], ["district_code", "school_id"])
        names = F.array(*[F.lit(n) for n in ENROLLMENT_BRANCHES])
        return out.select(
            "district_code", "class_id", "user_id", "role", "school_id",
            F.element_at(names, F.col("_branch") + 1).alias("branch"), "line_id")

    @cached_property
    def homeroom_enrollments(self) -> DataFrame:
        return self._enrollment_union([self.homeroom_student_rows, self.homeroom_teacher_rows], self.enrollment_parts)

    @cached_property
    def subject_enrollments(self) -> DataFrame:
        return self._enrollment_union([self.subject_people_rows, self.blend_teacher_rows], self.enrollment_parts)

    @cached_property
    def enrollments_branches(self) -> DataFrame:
        """All enrollments, one row per (class_id, user_id, role), with the branch that won."""
        return self._enrollment_union(self._all_branches, self.enrollment_parts)

    @property
    def _all_branches(self) -> list[DataFrame]:
        return [self.homeroom_student_rows, self.homeroom_teacher_rows, self.subject_people_rows, self.blend_teacher_rows]

    @cached_property
    def enrollments(self) -> DataFrame:
        return self.enrollments_branches.select("district_code", "class_id", "user_id", "role", "school_id")

    @cached_property
    def enrollments_by_user(self) -> DataFrame:
        """``enrollments`` of a run with keys by district, a user's rows in one partition: a join by user need not move them."""
        if not self.keys_by_district:
            raise ValueError("enrollments are kept together by user only where keys are unique per district")
        return self._enrollment_union(self._all_branches, self.enrollment_parts, ("district_code", "user_id", "role")).select(*self.enrollments.columns)

    @cached_property
    def classes_branches(self) -> DataFrame:
        """All classes, one row per class ID, homeroom rows first; with branch and candidate count."""
        cols = ["district_code", "class_id", "name", "grade", "school_id", "start_date", "end_date"]
        h = self.homeroom_classes.select(*cols, "line_id", F.lit(0).alias("_b"))
        s = self.subject_classes.select(*cols, "line_id", F.lit(1).alias("_b"))
        u = h.unionByName(s)
        g = u.groupBy(*(["district_code", "class_id"] if self.keys_by_district else ["class_id"])).agg(
            F.min(F.struct("_b", "line_id", *[c for c in cols if c != "class_id"])).alias("_f"),
            F.countDistinct("_b").cast("int").alias("candidates"),
        )
        return g.select(
            F.col("_f.district_code").alias("district_code"), "class_id",
            *[F.col(f"_f.{c}").alias(c) for c in cols if c not in ("district_code", "class_id")],
            F.when(F.col("_f._b") == 0, F.lit("homeroom")).otherwise(F.lit("subject")).alias("branch"),
            "candidates",
            F.col("_f.line_id").alias("line_id"),
        )

    @cached_property
    def classes(self) -> DataFrame:
        return self.classes_branches.select(
            "district_code", "class_id", "name", "grade", "school_id", "start_date", "end_date")
