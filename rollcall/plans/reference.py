"""Reference SQL of the conversion's tables, for checking the Spark plans.

Each entry is a DuckDB query over the landing tables registered as views
under their own names.  They share the definitions in
``roster_reference.sql`` and state the result independently of the Spark
code; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

from rollcall.profiles import ROLES

_CTES = (Path(__file__).with_name("roster_reference.sql")).read_text(encoding="utf-8")

_SELECTS = {
    "students": """
        SELECT line_id, district_code, student_number AS user_id, student_number,
          CASE WHEN profile = 'district74' THEN usual_first_name ELSE legal_first_name END AS first_name,
          CASE WHEN profile = 'district74' THEN usual_surname ELSE legal_surname END AS last_name,
          date_of_birth, grade_code AS grade,
          CASE WHEN regexp_replace(enrolment_status, '^[\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]+$', '', 'g')
                    IN ('Active', 'PreReg')
               THEN regexp_replace(enrolment_status, '^[\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]+$', '', 'g')
               ELSE 'Inactive' END AS enroll_status,
          school_number AS school_code, homeroom, previous_school_number AS prereg_school_code,
          CASE WHEN profile = 'district74' THEN legal_first_name ELSE usual_first_name END AS preferred_first_name,
          CASE WHEN profile = 'district74' THEN legal_surname ELSE usual_surname END AS preferred_last_name,
          '' AS community_hours, '' AS literacy_test_completed,
          CASE WHEN profile = 'district74' THEN student_number || '@sd74.bc.ca' ELSE student_email_address END
            AS email_address
        FROM demo_x
    """,
    "staff": """
        SELECT s.line_id, s.district_code, s.teacher_id AS user_id, s.first_name, s.last_name, s.email_address AS email,
          CASE WHEN lower(regexp_replace(s.teaching_staff, '^[\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]+$', '', 'g')) = 'y'
               THEN 'teacher' ELSE 'administrator' END AS role,
          s.school_number AS school_id
        FROM (SELECT DISTINCT ON (line_id) * FROM staff_info ORDER BY line_id) s
    """,
    "family": """
        SELECT c.line_id, c.district_code, c.first_name,
          CASE WHEN p.profile = 'district74' THEN c.surname ELSE c.last_name END AS last_name,
          c.email_address AS email, c.student_number AS student_user_id
        FROM (SELECT DISTINCT ON (line_id) * FROM emergency_contacts ORDER BY line_id) c
        LEFT JOIN params p USING (district_code)
    """,
    "infer_school_year": """
        SELECT district_code, year, source FROM params WHERE delivery = 'tables'
    """,
    "map_academic_dates": """
        SELECT p.district_code, p.year, d.start_date, d.end_date
        FROM params p JOIN dates d USING (district_code) WHERE p.delivery = 'tables'
    """,
    "section_grade": """
        SELECT district_code, section AS master_timetable_id, grade FROM sec_grade
    """,
    "course_title": """
        SELECT district_code, course_code, title FROM ctitle
    """,
    "detect_blends": """
        SELECT district_code, blend_id, session_key, school_id, sections, grades, name FROM blends
    """,
    "blend_grade_range": "SELECT blend_id, grades FROM blends",
    "blend_course_titles": "SELECT blend_id, titles FROM blends",
    "blend_name": "SELECT blend_id, name FROM blends",
    "assign_section_blend": """
        SELECT district_code, section AS master_timetable_id, blend_id FROM section_blend
    """,
    "blend_co_teachers": "SELECT blend_id, teacher AS teacher_id FROM co_teachers",
    "homeroom_classes": """
        SELECT district_code, class_id, name, grade, school_id, start_date, end_date FROM hr_classes
    """,
    "homeroom_teacher": "SELECT class_id, teacher AS teacher_id FROM hr_classes WHERE teacher IS NOT NULL",
    "subject_classes": """
        SELECT district_code, class_id, name, grade, school_id, start_date, end_date FROM subj_classes
    """,
    "resolve_class_id": "SELECT line_id, class_id, is_blend FROM subj",
    "apply_blend_attrs": "SELECT line_id, class_id, class_name AS name, class_grade AS grade FROM subj_attrs",
    "classes": """
        SELECT district_code, class_id, name, grade, school_id, start_date, end_date FROM all_classes
    """,
    "union_classes": """
        SELECT class_id, CASE WHEN b = 0 THEN 'homeroom' ELSE 'subject' END AS branch,
          CAST(candidates AS INTEGER) AS candidates
        FROM all_classes
    """,
    "enrollments": """
        SELECT district_code, class_id, user_id, role, school_id FROM all_enrollments
    """,
    "union_enrollments": """
        SELECT class_id, user_id, role,
          ['homeroom_student', 'homeroom_teacher', 'subject_student', 'blend_teacher', 'other_teacher'][b + 1] AS branch,
          school_id
        FROM all_enrollments
    """,
    "homeroom_enrollments": """
        SELECT district_code, class_id, user_id, role, school_id FROM (
          SELECT *, row_number() OVER (PARTITION BY class_id, user_id, role ORDER BY b, line_id) AS rn
          FROM enrollment_candidates WHERE b IN (0, 1)) WHERE rn = 1
    """,
    "subject_enrollments": """
        SELECT district_code, class_id, user_id, role, school_id FROM (
          SELECT *, row_number() OVER (PARTITION BY class_id, user_id, role ORDER BY b, line_id) AS rn
          FROM enrollment_candidates WHERE b IN (2, 3, 4)) WHERE rn = 1
    """,
    "explode_blend_teachers": """
        SELECT class_id, user_id, role, school_id FROM enrollment_candidates WHERE b = 3
    """,
    "grade_to_ceds": """
        SELECT DISTINCT grade AS raw, grade_code AS code FROM demo_x
        UNION
        SELECT DISTINCT grade AS raw, grade_code AS code FROM sched_x
    """,
    "dedup_keep_first": """
        SELECT district_code, teacher_id, first(line_id ORDER BY line_id) AS line_id,
          first(school_number ORDER BY line_id) AS school_number, first(last_name ORDER BY line_id) AS last_name
        FROM staff_info GROUP BY district_code, teacher_id
    """,
    "join_schedule_staff": """
        SELECT s.line_id, s.teacher AS teacher_id, st.last_name
        FROM sched_x s LEFT JOIN staff_first st
          ON st.district_code = s.district_code AND st.teacher = s.teacher AND s.teacher <> ''
    """,
    "join_schedule_course": """
        SELECT s.line_id, s.district_course_code AS course_code, cf.title
        FROM sched_x s LEFT JOIN course_first cf ON cf.district_code = s.district_code
          AND cf.school_number IS NOT DISTINCT FROM s.school_number
          AND cf.course_code IS NOT DISTINCT FROM s.district_course_code
    """,
}


_WS = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_HOMEROOM = "('IT', 'PR', 'PK', 'TK', 'KG', '01', '02', '03', '04', '05', '06', '07')"


def _short(x: str) -> str:
    return f"CASE WHEN length({x}) <= 100 THEN {x} ELSE regexp_replace(left({x}, 97), ' [^ ]*$', '') || '...' END"


_SELECTS.update({
    "distinct_homerooms": f"""
        SELECT district_code, school_number, homeroom, first(line_id ORDER BY line_id) AS line_id,
          first(grade_code ORDER BY line_id) AS grade_code,
          nullif({_strip("first(teacher_id ORDER BY line_id)")}, '') AS teacher_id,
          first(teacher_name ORDER BY line_id) AS teacher_name, count(DISTINCT line_id) AS students
        FROM demo_x WHERE grade_code IN {_HOMEROOM}
        GROUP BY district_code, school_number, homeroom
    """,
    "lookup_section_attrs": """
        SELECT line_id, section AS master_timetable_id, sgrade AS grade, title_or_unknown AS title FROM ci_attr
    """,
    "blend_id": """
        SELECT line_id, session_key, 'BLENDED_' || session_key || '_' || CAST(year AS VARCHAR) AS blend_id FROM ci_key
    """,
    "join_staff_roster": """
        SELECT s.line_id, s.teacher_id, r.staff_sourceid
        FROM (SELECT DISTINCT ON (line_id) * FROM staff_info ORDER BY line_id) s
        LEFT JOIN (SELECT district_code, teacher_id, first(staff_sourceid ORDER BY line_id) AS staff_sourceid
                   FROM staff_roster GROUP BY district_code, teacher_id) r
          ON r.district_code = s.district_code AND r.teacher_id = s.teacher_id
    """,
    "join_homeroom_students": "SELECT line_id, class_id FROM hr_students",
    "homeroom_class_id": f"""
        SELECT line_id, coalesce(school_number, '') || '_' || coalesce(homeroom, 'UnassignedHomeroom') || '_'
          || CAST(year AS VARCHAR) AS class_id
        FROM demo_x WHERE grade_code IN {_HOMEROOM}
    """,
    "homeroom_name": f"""
        SELECT line_id,
          CASE WHEN homeroom IS NULL OR {_strip("homeroom")} = '' THEN 'Unassigned Homeroom' ELSE homeroom END
          || CASE WHEN {_strip("teacher_name")} <> '' THEN ' - ' || teacher_name ELSE '' END
          || ' (' || CAST(year AS VARCHAR) || ')' AS name
        FROM demo_x WHERE grade_code IN {_HOMEROOM}
    """,
    "anti_join_blended": """
        SELECT line_id, class_id FROM subj s
        WHERE NOT EXISTS (SELECT 1 FROM blends b WHERE b.district_code = s.district_code AND b.blend_id = s.class_id)
    """,
    "normalize_keys": "SELECT line_id, teacher AS teacher_id, section AS master_timetable_id FROM sched_x",
    "filter_homeroom_grades": f"""
        SELECT line_id, district_code, grade_code FROM demo_x WHERE grade_code IN {_HOMEROOM}
    """,
    "filter_subject_grades": f"""
        SELECT line_id, district_code, grade_code FROM sched_x WHERE grade_code NOT IN {_HOMEROOM}
    """,
    "filter_blank_ids": "SELECT line_id, teacher AS teacher_id FROM sched_x WHERE teacher <> ''",
    "class_id_with_year": """
        SELECT line_id, CASE WHEN coalesce(section, '') = '' THEN '' ELSE section || '_' || CAST(year AS VARCHAR) END
          AS class_id
        FROM sched_x
    """,
    "class_name": f"""
        SELECT line_id, {_short("long_name")} AS name FROM (
          SELECT s.line_id,
            CASE WHEN {_strip("st.last_name")} <> '' THEN {_strip("st.last_name")} || ' ' ELSE '' END
            || coalesce(nullif({_strip("cf.title")}, ''), 'Unknown Course')
            || CASE WHEN {_strip("s.section_letter")} <> '' THEN ' (' || {_strip("s.section_letter")} || ')' ELSE '' END
            || ' ' || CAST(s.year AS VARCHAR) AS long_name
          FROM sched_x s
          LEFT JOIN staff_first st ON st.district_code = s.district_code AND st.teacher = s.teacher AND s.teacher <> ''
          LEFT JOIN course_first cf ON cf.district_code = s.district_code
            AND cf.school_number IS NOT DISTINCT FROM s.school_number
            AND cf.course_code IS NOT DISTINCT FROM s.district_course_code)
    """,
    "user_role": f"""
        SELECT line_id, CASE WHEN {_strip("teacher_id")} <> '' THEN 'teacher'
                             WHEN {_strip("student_id")} <> '' THEN 'student' ELSE 'unknown' END AS role
        FROM sched_raw
    """,
    "user_id": f"""
        SELECT line_id, CASE WHEN {_strip("teacher_id")} <> '' THEN teacher_id
                             WHEN {_strip("student_id")} <> '' THEN student_id ELSE 'UNKNOWN_ID' END AS user_id
        FROM sched_raw
    """,
    "truncate_name": f"""
        SELECT DISTINCT title, {_short("title")} AS short FROM course_info WHERE title IS NOT NULL
    """,
    "map_role": f"""
        SELECT DISTINCT teaching_staff AS raw,
          CASE WHEN lower({_strip("teaching_staff")}) = 'y' THEN 'teacher' ELSE 'administrator' END AS role
        FROM staff_info
    """,
    "enroll_status": f"""
        SELECT line_id, CASE WHEN {_strip("enrolment_status")} IN ('Active', 'PreReg') THEN {_strip("enrolment_status")}
                             ELSE 'Inactive' END AS enroll_status
        FROM demo_raw
    """,
    "map_columns": """
        SELECT line_id, student_number AS user_id, student_number, legal_first_name AS first_name,
          legal_surname AS last_name, date_of_birth, school_number AS school_code, homeroom,
          previous_school_number AS prereg_school_code, usual_first_name AS preferred_first_name,
          usual_surname AS preferred_last_name, student_email_address AS email_address
        FROM demo_raw
    """,
    "map_literal": "SELECT line_id, '' AS value FROM demo_raw",
    "map_missing_as_null": """
        SELECT line_id, CAST(NULL AS VARCHAR) AS a, CAST(NULL AS VARCHAR) AS b, grade AS c FROM demo_raw
    """,
    "map_transform": f"""
        SELECT 'staff_info' AS source_table, line_id,
          CASE WHEN lower({_strip("teaching_staff")}) = 'y' THEN 'teacher' ELSE 'administrator' END AS value
        FROM (SELECT DISTINCT ON (line_id) * FROM staff_info ORDER BY line_id)
        UNION ALL
        SELECT 'student_demographic', line_id, grade_code FROM demo_x
        UNION ALL
        SELECT 'course_info', line_id, {_short("title")}
        FROM (SELECT DISTINCT ON (line_id) * FROM course_info ORDER BY line_id)
    """,
    "email_template": "SELECT line_id, student_number || '@example.org' AS email FROM demo_raw",
    "section_grade_conflicts": """
        SELECT c.district_code, c.section AS master_timetable_id, c.grades, c.n_grades, sg.grade AS chosen FROM (
          SELECT district_code, section, list_sort(list_distinct(list(grade))) AS grades,
            count(DISTINCT grade) AS n_grades
          FROM sched_x WHERE section <> '' AND grade IS NOT NULL
          GROUP BY district_code, section HAVING count(DISTINCT grade) >= 2) c
        LEFT JOIN sec_grade sg ON sg.district_code = c.district_code AND sg.section = c.section
    """,
    "homeroom_teacher_conflicts": f"""
        SELECT district_code, school_number, homeroom,
          list_sort(list_distinct(list(t) FILTER (WHERE t IS NOT NULL))) AS teachers,
          first(t ORDER BY line_id) AS enrolled
        FROM (SELECT *, nullif({_strip("teacher_id")}, '') AS t FROM demo_x WHERE grade_code IN {_HOMEROOM})
        GROUP BY district_code, school_number, homeroom HAVING count(DISTINCT t) >= 2
    """,
    "dropped_rows_report": """
        SELECT 'student_demographic' AS source_table, line_id, 'repeated_line' AS reason, district_code,
          count(*) AS copies
        FROM student_demographic GROUP BY line_id, district_code HAVING count(*) > 1
        UNION ALL
        SELECT 'emergency_contacts', line_id, 'repeated_line', district_code, count(*)
        FROM emergency_contacts GROUP BY line_id, district_code HAVING count(*) > 1
        UNION ALL
        SELECT 'student_schedule', line_id, 'repeated_line', district_code, count(*)
        FROM student_schedule GROUP BY line_id, district_code HAVING count(*) > 1
        UNION ALL
        SELECT 'student_schedule', line_id, 'blank_section', district_code, 1 FROM sched_x
        WHERE coalesce(section, '') = ''
        UNION ALL
        SELECT 'student_schedule', line_id, 'blank_teacher', district_code, 1 FROM subj
        WHERE NOT is_blend AND coalesce(teacher, '') = ''
    """,
    "orphan_blends": """
        SELECT b.district_code, b.blend_id,
          CASE WHEN EXISTS (SELECT 1 FROM section_blend sb
                            WHERE sb.district_code = b.district_code AND sb.blend_id = b.blend_id)
               THEN 'no_subject_rows' ELSE 'lost_sections' END AS reason,
          (SELECT count(*) FROM co_teachers t WHERE t.district_code = b.district_code AND t.blend_id = b.blend_id)
            AS teachers,
          EXISTS (SELECT 1 FROM all_enrollments e WHERE e.class_id = b.blend_id AND e.role = 'teacher') AS enrolled
        FROM blends b WHERE NOT EXISTS (SELECT 1 FROM all_classes c WHERE c.class_id = b.blend_id)
    """,
})

_COUNT_ITEMS = (
    [f"source:{r}" for r in ("student_demographic", "staff_info", "emergency_contacts", "student_schedule",
                             "course_info", "class_info")]
    + ["classes:homeroom", "classes:section", "classes:blend", "blends:detected", "blends:orphan"]
    + [f"enrollments:{b}" for b in ("homeroom_student", "homeroom_teacher", "subject_student", "blend_teacher",
                                    "other_teacher")]
    + ["schedule:blank_section"]
    + [f"output:{e}" for e in ("Students", "Staff", "Family", "Classes", "Enrollments")]
)
_ITEM_LIST = "[" + ", ".join(f"'{i}'" for i in _COUNT_ITEMS) + "]"
_SOURCES = " UNION ALL ".join(
    f"SELECT district_code, 'source:{t}' AS item, count(DISTINCT line_id) AS n FROM {t} GROUP BY district_code"
    for t in ("student_demographic", "staff_info", "emergency_contacts", "student_schedule", "course_info",
              "class_info"))

_SELECTS["run_counts"] = f"""
    SELECT p.district_code, i.item, coalesce(c.n, 0) AS n
    FROM params p CROSS JOIN (SELECT unnest({_ITEM_LIST}) AS item) i
    LEFT JOIN (
      {_SOURCES}
      UNION ALL
      SELECT district_code,
        CASE WHEN b = 0 THEN 'classes:homeroom'
             WHEN class_id IN (SELECT blend_id FROM blends) THEN 'classes:blend' ELSE 'classes:section' END,
        count(*)
      FROM all_classes GROUP BY ALL
      UNION ALL SELECT district_code, 'blends:detected', count(*) FROM blends GROUP BY district_code
      UNION ALL SELECT district_code, 'blends:orphan', count(*) FROM blends b
        WHERE NOT EXISTS (SELECT 1 FROM all_classes c WHERE c.class_id = b.blend_id) GROUP BY district_code
      UNION ALL SELECT district_code,
        'enrollments:' || ['homeroom_student', 'homeroom_teacher', 'subject_student', 'blend_teacher',
                           'other_teacher'][b + 1], count(*)
      FROM all_enrollments GROUP BY ALL
      UNION ALL SELECT district_code, 'schedule:blank_section', count(*) FROM sched_x
        WHERE coalesce(section, '') = '' GROUP BY district_code
      UNION ALL SELECT district_code, 'output:Students', count(*) FROM demo_x GROUP BY district_code
      UNION ALL SELECT district_code, 'output:Staff', count(DISTINCT line_id) FROM staff_info GROUP BY district_code
      UNION ALL SELECT district_code, 'output:Family', count(DISTINCT line_id) FROM emergency_contacts
        GROUP BY district_code
      UNION ALL SELECT district_code, 'output:Classes', count(*) FROM all_classes GROUP BY district_code
      UNION ALL SELECT district_code, 'output:Enrollments', count(*) FROM all_enrollments GROUP BY district_code
    ) c ON c.district_code = p.district_code AND c.item = i.item
    WHERE p.delivery = 'tables'
"""

_SELECTS["roster_integrity_report"] = """
    SELECT p.district_code, i.check_name, coalesce(c.n, 0) AS n
    FROM params p CROSS JOIN (SELECT unnest(['class_id_repeated', 'enrollment_key_repeated', 'student_without_class',
                                             'teacher_without_class', 'name_over_100']) AS check_name) i
    LEFT JOIN (
      SELECT district_code, 'class_id_repeated' AS check_name, count(*) AS n FROM (
        SELECT min(district_code) AS district_code FROM all_classes GROUP BY class_id HAVING count(*) > 1)
      GROUP BY district_code
      UNION ALL
      SELECT district_code, 'enrollment_key_repeated', count(*) FROM (
        SELECT min(district_code) AS district_code FROM all_enrollments GROUP BY class_id, user_id, role
        HAVING count(*) > 1) GROUP BY district_code
      UNION ALL
      SELECT district_code, CASE WHEN role = 'student' THEN 'student_without_class' ELSE 'teacher_without_class' END,
        count(*)
      FROM all_enrollments e WHERE NOT EXISTS (SELECT 1 FROM all_classes c WHERE c.class_id = e.class_id)
      GROUP BY ALL
      UNION ALL
      SELECT district_code, 'name_over_100', count(*) FROM all_classes WHERE b = 1 AND length(name) > 100
      GROUP BY district_code
    ) c ON c.district_code = p.district_code AND c.check_name = i.check_name
    WHERE p.delivery = 'tables'
"""


# Enrollments of every district's own run, where other districts cannot displace a row.
OWN_ENROLLMENTS = """
    SELECT district_code, class_id, user_id, role, school_id, b FROM (
      SELECT *, row_number() OVER (PARTITION BY district_code, class_id, user_id, role ORDER BY b, line_id) AS rn
      FROM enrollment_candidates) WHERE rn = 1
      AND district_code IN (SELECT district_code FROM districts WHERE delivery = 'tables')
"""

_SELECTS["student_transfers"] = """
    SELECT d.line_id, d.district_code, d.student_number,
      row_number() OVER (PARTITION BY d.district_code, d.student_number ORDER BY d.line_id) AS line_no,
      row_number() OVER (PARTITION BY d.district_code, d.student_number ORDER BY d.line_id DESC) = 1 AS latest,
      d.school_number, d.extracted_at, s.enroll_status, h.class_id
    FROM demo_raw d
    JOIN (SELECT district_code, student_number FROM student_demographic
          GROUP BY ALL HAVING count(DISTINCT school_number) > 1) t
      ON t.district_code = d.district_code AND t.student_number = d.student_number
    JOIN (""" + _SELECTS["students"] + """) s ON s.line_id = d.line_id
    LEFT JOIN (SELECT DISTINCT line_id, class_id FROM hr_students) h ON h.line_id = d.line_id
"""

_SELECTS["staff_multi_school"] = f"""
    SELECT t.district_code, t.teacher_id, e.class_id, t.staff_schools,
      ['homeroom_student', 'homeroom_teacher', 'subject_student', 'blend_teacher', 'other_teacher'][e.b + 1] AS branch,
      e.school_id, CASE WHEN e.b IS NOT NULL THEN coalesce(e.school_id IN (SELECT unnest(t.staff_schools)), false) END AS agrees
    FROM (SELECT district_code, teacher AS teacher_id, list_sort(list(DISTINCT school_number)) AS staff_schools
          FROM (SELECT district_code, school_number, regexp_replace(teacher_id,
                  '^[\\s\\p{{Z}}\\x{{85}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}]+$', '', 'g') AS teacher
                FROM staff_info WHERE school_number IS NOT NULL
                  AND district_code IN (SELECT district_code FROM districts WHERE delivery = 'tables'))
          WHERE teacher <> '' GROUP BY ALL HAVING count(DISTINCT school_number) > 1) t
    LEFT JOIN ({OWN_ENROLLMENTS}) e ON e.role = 'teacher' AND e.district_code = t.district_code AND e.user_id = t.teacher_id
"""

_SELECTS["upload_user_check"] = f"""
    SELECT district_code, problem, user_id, count(*) AS n FROM (
      SELECT e.district_code, 'student_unknown' AS problem, e.user_id FROM ({OWN_ENROLLMENTS}) e
      WHERE role = 'student' AND NOT EXISTS (FROM demo_x s WHERE s.district_code = e.district_code AND s.student_number = e.user_id)
      UNION ALL
      SELECT e.district_code, CASE WHEN s.user_id IS NULL THEN 'teacher_unknown' ELSE 'teacher_is_administrator' END, e.user_id
      FROM ({OWN_ENROLLMENTS}) e
      LEFT JOIN (SELECT district_code, user_id, bool_or(role = 'teacher') AS teaches FROM ({_SELECTS["staff"]}) GROUP BY ALL) s
        ON s.district_code = e.district_code AND s.user_id = e.user_id
      WHERE e.role = 'teacher' AND NOT coalesce(s.teaches, false)
      UNION ALL
      SELECT c.district_code, 'family_unknown', c.student_user_id FROM ({_SELECTS["family"]}) c
      WHERE NOT EXISTS (FROM demo_x s WHERE s.district_code = c.district_code AND s.student_number = c.student_user_id)
      UNION ALL
      SELECT s.district_code, 'student_not_enrolled', s.user_id FROM ({_SELECTS["students"]}) s
      WHERE enroll_status IN ('Active', 'PreReg') AND NOT EXISTS (FROM ({OWN_ENROLLMENTS}) e
        WHERE e.role = 'student' AND s.district_code = e.district_code AND s.user_id = e.user_id)
      UNION ALL
      SELECT s.district_code, 'teacher_not_enrolled', s.user_id FROM ({_SELECTS["staff"]}) s
      WHERE role = 'teacher' AND NOT EXISTS (FROM ({OWN_ENROLLMENTS}) e
        WHERE e.role = 'teacher' AND s.district_code = e.district_code AND s.user_id = e.user_id))
    WHERE district_code IN (SELECT district_code FROM districts WHERE delivery = 'tables')
    GROUP BY ALL
"""

_LINES = " UNION ".join(f"SELECT district_code, '{name}' AS table_name, line_id, extracted_at FROM {name}"
                        for name in (*ROLES, "staff_roster"))

_SELECTS["late_lines_report"] = f"""
    SELECT p.district_code, t.table_name, count(DISTINCT l.line_id) AS lines,
      count(DISTINCT l.line_id) FILTER (l.late) AS late_lines,
      count(DISTINCT l.line_id) FILTER (l.late) / nullif(count(DISTINCT l.line_id), 0) AS share,
      CASE WHEN t.table_name IN ('student_demographic', 'staff_info', 'course_info', 'student_schedule')
           THEN count(k.line_id) FILTER (k.kind = 'pick') END AS picks,
      CASE WHEN t.table_name IN ('student_demographic', 'staff_info', 'course_info', 'student_schedule')
           THEN count(k.line_id) FILTER (k.kind = 'pick' AND l.late) END AS late_picks,
      CASE WHEN t.table_name = 'student_schedule' THEN count(k.line_id) FILTER (k.kind = 'grade' AND l.late) END AS late_grades
    FROM districts p
    CROSS JOIN (SELECT unnest({[*ROLES, "staff_roster"]}) AS table_name) t
    LEFT JOIN (SELECT *, extracted_at >= min(extracted_at) OVER (PARTITION BY district_code, table_name) + INTERVAL 168 HOUR AS late
               FROM ({_LINES})) l ON l.district_code = p.district_code AND l.table_name = t.table_name
    LEFT JOIN (
      SELECT 'student_demographic' AS table_name, min(line_id) AS line_id, 'pick' AS kind FROM demo_x
      WHERE grade_code IN ('IT', 'PR', 'PK', 'TK', 'KG', '01', '02', '03', '04', '05', '06', '07')
      GROUP BY district_code, school_number, homeroom
      UNION ALL SELECT 'staff_info', min(line_id), 'pick' FROM staff_info GROUP BY district_code, teacher_id
      UNION ALL SELECT 'course_info', min(line_id), 'pick' FROM course_info WHERE title IS NOT NULL AND course_code IS NOT NULL
      GROUP BY district_code, course_code
      UNION ALL SELECT 'student_schedule', line_id, 'pick' FROM subj_classes
      UNION ALL SELECT 'student_schedule', max(line_id), 'grade' FROM (
        SELECT district_code, section, min(line_id) AS line_id FROM sched_x WHERE section <> '' AND grade IS NOT NULL
        GROUP BY district_code, section, grade) GROUP BY district_code, section
    ) k ON k.table_name = l.table_name AND k.line_id = l.line_id
    WHERE p.delivery = 'tables' GROUP BY p.district_code, t.table_name
"""


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    return {name: f"WITH {_CTES.strip()}\n{body.strip()}" for name, body in _SELECTS.items()}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


_CTES = _strip_comments(_CTES)
