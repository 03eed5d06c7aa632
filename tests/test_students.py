"""Queries about students and their timetable against plain computations over the same tables."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rollcall.functions.text import WHITE_SPACE
from rollcall.plans import blends, subjects, timetable
from rollcall.plans.duplicates import _pieces, plain_name, same_student_matches, similar_names
from rollcall.plans.households import households
from rollcall.plans.people import students as student_rows


def rows(spark, name, *columns, root="odd"):
    return spark.read.parquet(os.path.join(data_dir(root), f"{name}.parquet")).select(*columns).distinct().collect()


def born(text):
    for form in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            if text and len(text) == 10:
                return dt.datetime.strptime(text, form).date()
        except ValueError:
            pass
    return None


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def expected_matches(people, most):
    """Every two people: (student, birth date, name) triples."""
    found = {}
    by_day, by_name = defaultdict(set), defaultdict(set)
    for person in people:
        by_day[person[1]].add(person)
        by_name[person[2]].add(person)
    for group in by_day.values():
        for (a, _, x), (b, _, y) in itertools.combinations(sorted(group), 2):
            if a != b and abs(len(x) - len(y)) <= most and (n := edits(x, y)) <= most:
                found[a, b] = min(found.get((a, b)) if found.get((a, b)) is not None else n, n)
    for group in by_name.values():
        for (a, x, _), (b, y, _) in itertools.combinations(sorted(group), 2):
            same = (x.year == y.year) + (x.month == y.month) + (x.day == y.day)
            if a != b and x != y and (same == 2 or (x.year, x.month, x.day) == (y.year, y.day, y.month)):
                found.setdefault((a, b), None)
    return {(*a, *b, n) for (a, b), n in found.items()}


def people_of(lines):
    return {((r[0], r[1]), day, name) for r in lines for day in [born(r[2])] for first, last in (r[3:5], r[5:7])
            if day and first is not None and last is not None for name in [plain_name(first + last)] if name}


NAMES = ["district_code", "student_number", "date_of_birth", "legal_first_name", "legal_surname", "usual_first_name", "usual_surname"]


def test_same_students(spark):
    got = [tuple(r) for r in same_student_matches(spark, data_dir("odd")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_matches(people_of(rows(spark, "student_demographic", *NAMES)), 2)


@pytest.mark.parametrize("most", [0, 1, 3])
def test_same_students_made_up(spark, tmp_path, most):
    """Made-up short names, swapped dates, accents and one student with several lines."""
    names = ["Ann", "An", "Bo", "B", "Anna", "Ánn", "Nana", "Bob", "Joanna", "Johanna", "Jonas", "Ann-Lee", "?", None]
    days = ["2010-03-04", "2010-04-03", "04/03/2010", "2011-03-04", "2010-03-05", "2010-02-31", "unknown", None]
    lines = [("D" + str(i % 2), str(i % 120), days[i % 8], names[i % 14], names[i // 14 % 14] or "", None, "x") for i in range(400)]
    spark.createDataFrame(lines, ", ".join(f"{c} string" for c in NAMES)).write.parquet(f"{tmp_path}/student_demographic.parquet")
    spark.createDataFrame([], "district_code string").write.parquet(f"{tmp_path}/districts.parquet")
    got = [tuple(r) for r in same_student_matches(spark, str(tmp_path), most).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_matches(people_of(lines), most)


def test_similar_names_look_in_few_places(spark, capsys):
    """Names give few rows to join, and these are shuffled, however small the table of names looks."""
    names = spark.createDataFrame([(dt.date(2010, 3, 4), "".join(n)) for i in range(1, 7) for n in itertools.product("ab", repeat=i)], "born date, name string")
    near = similar_names(names, 2)
    got = {tuple(sorted(r[1:3])) for r in near.collect()}
    every = [r.name for r in names.collect()]
    assert got == {(a, b) for a, b in itertools.combinations(sorted(every), 2) if edits(a, b) <= 2}
    near.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    found_by, looks_for = _pieces(2)
    assert names.where("length(name) = 6").select(F.size(found_by) + F.size(looks_for)).distinct().collect() == [(15,)]


def expected_households(students, contacts):
    group = {s: {s} for s in students}
    first = {}
    for district, student, address in contacts:
        if address:
            other = first.setdefault((district, address), (district, student))
            if group[other] is not group[district, student]:
                group[other] |= group[district, student]
                for s in group[other]:
                    group[s] = group[other]
    reached = Counter(min(group[s]) for s in first.values())
    return {(*s, min(g)[1], len(g), reached[min(g)]) for s, g in group.items()}


def test_households(spark, tmp_path):
    """The given tables, and a made-up chain of students with one address that half of all share."""
    contacts = {(r[0], r[1], (r[2] or "").strip().lower()) for r in rows(spark, "emergency_contacts", "district_code", "student_number", "email_address") if r[1] is not None}
    students = {tuple(r) for r in rows(spark, "student_demographic", "district_code", "student_number")} | {c[:2] for c in contacts}
    assert {tuple(r) for r in households(spark, data_dir("odd")).collect()} == expected_households(students, contacts)

    chain = [("D", f"{i * 7 % 200:03}", f"{'M' if shift else 'm'}{i + shift}@x ") for i in range(200) for shift in (0, 1)]
    chain += [("E", str(i), "office@x") for i in range(150)] + [("E", "1", None), ("E", None, "office@x"), ("E", "alone", " "), ("D", "001", None)]
    spark.createDataFrame(chain, "district_code string, student_number string, email_address string").write.parquet(f"{tmp_path}/emergency_contacts.parquet")
    spark.createDataFrame([("F", "1"), ("F", None)], "district_code string, student_number string").write.parquet(f"{tmp_path}/student_demographic.parquet")
    spark.createDataFrame([], "district_code string").write.parquet(f"{tmp_path}/districts.parquet")
    got = {tuple(r) for r in households(spark, str(tmp_path)).collect()}
    known = [(d, s, (a or "").strip().lower()) for d, s, a in chain if s]
    assert got == expected_households({c[:2] for c in known} | {("F", "1")}, known)
    assert ("D", "003", "000", 200, 201) in got


def strip(text):
    return (text or "").strip(WHITE_SPACE)


def test_timetable_conflicts(spark):
    root = data_dir("odd")
    blend = {(r[0], r[1]): r[2] for r in blends.assign_section_blend(spark, root).collect()}
    meets, booked = defaultdict(set), defaultdict(set)
    for d, section, *time in rows(spark, "class_info", "district_code", "master_timetable_id", "term", "semester", "day", "period"):
        if None not in time and strip(section):
            meets[d, strip(section)].add(tuple(time))
    for d, student, section in rows(spark, "student_schedule", "district_code", "student_id", "master_timetable_id"):
        if student is not None:
            for time in meets[d, strip(section)]:
                booked[d, student, *time].add(strip(section))
    expected = {(*key, n, tuple(sorted(s))) for key, s in booked.items() for n in [len({(blend.get((key[0], x)), x if (key[0], x) not in blend else "") for x in s})] if n > 1}
    got = [(*r[:7], tuple(r[7])) for r in timetable.timetable_conflicts(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_course_titles(spark):
    root = data_dir("odd")
    schools, students = defaultdict(set), defaultdict(set)
    for d, code, title, school in rows(spark, "course_info", "district_code", "course_code", "title", "school_number"):
        if strip(title):
            schools[d, code, " ".join(strip(title).lower().split())].add(school)
    pupil = {r[0]: tuple(r)[1:] for r in rows(spark, "student_schedule", "line_id", "district_code", "student_id")}
    for line, code, title in subjects.join_schedule_course(spark, root).collect():
        if pupil[line][1] is not None and strip(title):
            students[pupil[line][0], code, " ".join(strip(title).lower().split())].add(pupil[line][1])
    courses = defaultdict(list)
    for key, where in schools.items():
        courses[key[:2]].append((-len(where), -len(students[key]), key[2]))
    expected = {(*course, t, -s, -n, (s, n, t) == min(titles)) for course, titles in courses.items() if len(titles) > 1 for s, n, t in titles}
    assert {tuple(r) for r in timetable.course_title_variants(spark, root).collect()} == expected


def test_courses_taken_together(spark):
    taken = defaultdict(set)
    for d, student, course in rows(spark, "student_schedule", "district_code", "student_id", "district_course_code"):
        if student is not None and course is not None:
            taken[d, student].add(course)
    total = Counter(d for d, _ in taken)
    counts = Counter((d, c) for (d, _), courses in taken.items() for k in range(2, len(courses) + 1) for c in itertools.combinations(sorted(courses), k))
    common = {key: n for key, n in counts.items() if n / total[key[0]] >= 0.05}
    implied = {(d, part) for (d, c), n in common.items() if len(c) > 2 for part in itertools.combinations(c, len(c) - 1) if common.get((d, part)) == n}
    expected = {(d, c, n, n / total[d]) for (d, c), n in common.items() if (d, c) not in implied}
    got = [(r[0], tuple(r[1]), r[2], r[3]) for r in timetable.course_combinations(spark, data_dir("odd")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
