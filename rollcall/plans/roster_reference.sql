-- Reference definitions of the roster conversion in plain SQL (DuckDB dialect),
-- over the landing tables registered as views under their own names.
-- Written independently of the Spark plans, as the statement of what each
-- table must contain; the per-query SELECTs live in reference.py.
-- strip(x) below is spelled out as a regular expression over Unicode blanks.
sy AS (
  SELECT district_code, first(school_year ORDER BY line_id) AS first_sy
  FROM student_schedule WHERE school_year IS NOT NULL GROUP BY district_code
),
sy_head AS (
  SELECT district_code,
    regexp_replace(substr(first_sy, 1, 4), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS head
  FROM sy
),
params AS (
  SELECT d.district_code, d.profile, d.delivery,
    coalesce(
      CASE WHEN regexp_full_match(h.head, '[+-]?[0-9](_?[0-9])*') THEN CAST(replace(h.head, '_', '') AS INTEGER) END,
      CASE WHEN month(current_date) >= 8 THEN year(current_date) ELSE year(current_date) - 1 END) AS year,
    CASE WHEN regexp_full_match(h.head, '[+-]?[0-9](_?[0-9])*') THEN 'schedule' ELSE 'clock' END AS source
  FROM districts d LEFT JOIN sy_head h USING (district_code)
),
dates AS (
  SELECT district_code, profile, year,
    CASE WHEN profile = 'district74' THEN '2025-08-25' ELSE CAST(year AS VARCHAR) || '-08-25' END AS start_date,
    CASE WHEN profile = 'district74' THEN '2026-07-25' ELSE CAST(year + 1 AS VARCHAR) || '-07-25' END AS end_date
  FROM params
),
sched_d AS (SELECT DISTINCT district_code FROM student_schedule),
course_d AS (SELECT DISTINCT district_code FROM course_info),
demo_raw AS (SELECT DISTINCT ON (line_id) * FROM student_demographic ORDER BY line_id),
demo AS (
  SELECT d.*, p.profile, p.year,
    upper(regexp_replace(d.grade, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) AS g_up
  FROM demo_raw d LEFT JOIN params p USING (district_code)
),
demo_x AS (
  SELECT *,
    CASE
      WHEN g_up = 'INFANT/TODDLER' THEN 'IT'
      WHEN g_up = 'PRESCHOOL' THEN 'PR'
      WHEN g_up IN ('PRE-K', 'PREKINDERGARTEN') THEN 'PK'
      WHEN g_up IN ('TK', 'TRANSITIONAL KINDERGARTEN') THEN 'TK'
      WHEN g_up IN ('KINDERGARTEN', 'K', 'EL', 'KF') THEN 'KG'
      WHEN regexp_full_match(g_up, '0?[1-9]') THEN '0' || right(g_up, 1)
      WHEN g_up IN ('10', '11', '12', '13') THEN g_up
      WHEN g_up = 'POSTSECONDARY' THEN 'PS'
      WHEN g_up = 'OTHER' THEN 'Other'
      ELSE 'UG'
    END AS grade_code
  FROM demo
),
hr_lines AS (
  SELECT * FROM demo_x
  WHERE grade_code IN ('IT', 'PR', 'PK', 'TK', 'KG', '01', '02', '03', '04', '05', '06', '07')
    AND district_code IN (SELECT district_code FROM sched_d)
),
hr_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY district_code, school_number, homeroom ORDER BY line_id) AS rn
    FROM hr_lines) WHERE rn = 1
),
hr_classes AS (
  SELECT f.district_code,
    coalesce(f.school_number, '') || '_' || coalesce(f.homeroom, 'UnassignedHomeroom') || '_' || CAST(f.year AS VARCHAR) AS class_id,
    CASE WHEN f.homeroom IS NULL
           OR regexp_replace(f.homeroom, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') = ''
         THEN 'Unassigned Homeroom' ELSE f.homeroom END
      || CASE WHEN regexp_replace(f.teacher_name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> ''
              THEN ' - ' || f.teacher_name ELSE '' END
      || ' (' || CAST(f.year AS VARCHAR) || ')' AS name,
    f.grade_code AS grade, f.school_number AS school_id, dt.start_date, dt.end_date, f.line_id,
    nullif(regexp_replace(f.teacher_id, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '') AS teacher
  FROM hr_first f LEFT JOIN dates dt USING (district_code)
),
hr_students AS (
  SELECT district_code,
    coalesce(school_number, '') || '_' || coalesce(homeroom, 'UnassignedHomeroom') || '_' || CAST(year AS VARCHAR) AS class_id,
    CASE WHEN profile = 'district74' THEN student_number ELSE student_id END AS user_id,
    school_number AS school_id, line_id
  FROM hr_lines
),
sched_raw AS (SELECT DISTINCT ON (line_id) * FROM student_schedule ORDER BY line_id),
sched AS (
  SELECT s.*, p.profile, p.year,
    regexp_replace(s.master_timetable_id, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS section,
    regexp_replace(s.teacher_id, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS teacher,
    upper(regexp_replace(s.grade, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) AS g_up
  FROM sched_raw s LEFT JOIN params p USING (district_code)
),
sched_x AS (
  SELECT *,
    CASE
      WHEN g_up = 'INFANT/TODDLER' THEN 'IT'
      WHEN g_up = 'PRESCHOOL' THEN 'PR'
      WHEN g_up IN ('PRE-K', 'PREKINDERGARTEN') THEN 'PK'
      WHEN g_up IN ('TK', 'TRANSITIONAL KINDERGARTEN') THEN 'TK'
      WHEN g_up IN ('KINDERGARTEN', 'K', 'EL', 'KF') THEN 'KG'
      WHEN regexp_full_match(g_up, '0?[1-9]') THEN '0' || right(g_up, 1)
      WHEN g_up IN ('10', '11', '12', '13') THEN g_up
      WHEN g_up = 'POSTSECONDARY' THEN 'PS'
      WHEN g_up = 'OTHER' THEN 'Other'
      ELSE 'UG'
    END AS grade_code
  FROM sched
),
sec_first_grade AS (
  SELECT district_code, section, grade, min(line_id) AS first_line
  FROM sched_x WHERE grade IS NOT NULL AND section <> '' GROUP BY ALL
),
sec_grade AS (
  SELECT district_code, section, arg_max(grade, first_line) AS grade FROM sec_first_grade GROUP BY ALL
),
ctitle AS (
  SELECT district_code, course_code, first(title ORDER BY line_id) AS title
  FROM course_info WHERE title IS NOT NULL AND course_code IS NOT NULL GROUP BY ALL
),
ci AS (
  SELECT c.*, p.year,
    regexp_replace(c.master_timetable_id, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS section,
    regexp_replace(c.teacher_id, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS teacher
  FROM class_info c LEFT JOIN params p USING (district_code)
),
ci_key AS (
  SELECT *,
    coalesce(school_number, '') || '_' || coalesce(teacher, '') || '_' || coalesce(term, '') || '_'
      || coalesce(semester, '') || '_' || coalesce(day, '') || '_' || coalesce(period, '') AS session_key
  FROM ci
),
ci_attr AS (
  SELECT k.*, sg.grade AS sgrade, coalesce(ct.title, 'Unknown Course') AS title_or_unknown,
    upper(regexp_replace(sg.grade, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) AS sg_up
  FROM ci_key k
  LEFT JOIN sec_grade sg ON sg.district_code = k.district_code AND sg.section = k.section
  LEFT JOIN ctitle ct ON ct.district_code = k.district_code AND ct.course_code = k.course_code
),
ci_graded AS (
  SELECT *,
    CASE
      WHEN sgrade IS NULL THEN NULL
      WHEN sg_up = 'INFANT/TODDLER' THEN 'IT'
      WHEN sg_up = 'PRESCHOOL' THEN 'PR'
      WHEN sg_up IN ('PRE-K', 'PREKINDERGARTEN') THEN 'PK'
      WHEN sg_up IN ('TK', 'TRANSITIONAL KINDERGARTEN') THEN 'TK'
      WHEN sg_up IN ('KINDERGARTEN', 'K', 'EL', 'KF') THEN 'KG'
      WHEN regexp_full_match(sg_up, '0?[1-9]') THEN '0' || right(sg_up, 1)
      WHEN sg_up IN ('10', '11', '12', '13') THEN sg_up
      WHEN sg_up = 'POSTSECONDARY' THEN 'PS'
      WHEN sg_up = 'OTHER' THEN 'Other'
      ELSE 'UG'
    END AS gcode
  FROM ci_attr
  WHERE district_code IN (SELECT district_code FROM sched_d) AND district_code IN (SELECT district_code FROM course_d)
),
blend_groups AS (
  SELECT district_code, session_key, count(*) AS n_lines, count(DISTINCT gcode) AS n_grades,
    first(school_number ORDER BY line_id) AS school_id,
    first(teacher_name ORDER BY line_id) AS first_teacher_name,
    first(year ORDER BY line_id) AS year,
    list_sort(list_distinct(list(section))) AS sections,
    array_to_string(list_sort(list_distinct(list(gcode) FILTER (WHERE gcode IS NOT NULL))), '/') AS grades,
    array_to_string(list_sort(list_distinct(list(title_or_unknown))), ' / ') AS titles
  FROM ci_graded GROUP BY ALL
),
blend_raw AS (
  SELECT district_code, 'BLENDED_' || session_key || '_' || CAST(year AS VARCHAR) AS blend_id, session_key, school_id,
    sections, grades, titles,
    CASE WHEN regexp_replace(first_teacher_name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> ''
         THEN regexp_replace(first_teacher_name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') || ' '
         ELSE '' END || titles || ' (' || grades || ') ' || CAST(year AS VARCHAR) AS long_name
  FROM blend_groups WHERE n_lines >= 2 AND n_grades >= 2
),
blends AS (
  SELECT * EXCLUDE (long_name),
    CASE WHEN length(long_name) <= 100 THEN long_name
         ELSE regexp_replace(left(long_name, 97), ' [^ ]*$', '') || '...' END AS name
  FROM blend_raw
),
members AS (
  SELECT DISTINCT district_code, blend_id, session_key, unnest(sections) AS section FROM blends
),
section_blend AS (
  SELECT district_code, section, arg_max(blend_id, session_key) AS blend_id FROM members GROUP BY ALL
),
co_teachers AS (
  SELECT DISTINCT m.district_code, m.blend_id, c.teacher
  FROM members m JOIN ci c ON c.district_code = m.district_code AND c.section = m.section
  WHERE c.teacher <> ''
),
subj AS (
  SELECT s.*, coalesce(sb.blend_id, s.section || '_' || CAST(s.year AS VARCHAR)) AS class_id,
    sb.blend_id IS NOT NULL AS is_blend,
    CASE WHEN s.profile = 'district74' THEN s.student_number ELSE s.student_id END AS student_key
  FROM sched_x s LEFT JOIN section_blend sb ON sb.district_code = s.district_code AND sb.section = s.section
  WHERE s.grade_code NOT IN ('IT', 'PR', 'PK', 'TK', 'KG', '01', '02', '03', '04', '05', '06', '07') AND s.section <> ''
),
staff_first AS (
  SELECT district_code,
    regexp_replace(teacher_id, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS teacher,
    first(last_name ORDER BY line_id) AS last_name
  FROM staff_info GROUP BY ALL
),
course_first AS (
  SELECT district_code, school_number, course_code, first(title ORDER BY line_id) AS title FROM course_info GROUP BY ALL
),
subj_named AS (
  SELECT s.*,
    CASE WHEN regexp_replace(st.last_name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> ''
         THEN regexp_replace(st.last_name, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') || ' '
         ELSE '' END
    || coalesce(nullif(regexp_replace(cf.title, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ''), 'Unknown Course')
    || CASE WHEN regexp_replace(s.section_letter, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> ''
            THEN ' (' || regexp_replace(s.section_letter, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') || ')'
            ELSE '' END
    || ' ' || CAST(s.year AS VARCHAR) AS long_name
  FROM subj s
  LEFT JOIN staff_first st ON st.district_code = s.district_code AND st.teacher = s.teacher AND s.teacher <> ''
  LEFT JOIN course_first cf ON cf.district_code = s.district_code
    AND cf.school_number IS NOT DISTINCT FROM s.school_number AND cf.course_code IS NOT DISTINCT FROM s.district_course_code
),
subj_attrs AS (
  SELECT n.*,
    CASE WHEN n.is_blend THEN b.name
         WHEN length(n.long_name) <= 100 THEN n.long_name
         ELSE regexp_replace(left(n.long_name, 97), ' [^ ]*$', '') || '...' END AS class_name,
    CASE WHEN n.is_blend THEN '' ELSE n.grade_code END AS class_grade
  FROM subj_named n LEFT JOIN blends b ON b.district_code = n.district_code AND b.blend_id = n.class_id
),
subj_classes AS (
  SELECT a.district_code, a.class_id, a.class_name AS name, a.class_grade AS grade, a.school_number AS school_id,
    dt.start_date, dt.end_date, a.line_id
  FROM (SELECT *, row_number() OVER (PARTITION BY district_code, class_id ORDER BY line_id) AS rn FROM subj_attrs) a
  LEFT JOIN dates dt USING (district_code)
  WHERE a.rn = 1
),
class_candidates AS (
  SELECT district_code, class_id, name, grade, school_id, start_date, end_date, 0 AS b, line_id FROM hr_classes
  UNION ALL
  SELECT district_code, class_id, name, grade, school_id, start_date, end_date, 1 AS b, line_id FROM subj_classes
),
all_classes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY b, line_id) AS rn,
      count(DISTINCT b) OVER (PARTITION BY class_id) AS candidates
    FROM class_candidates) WHERE rn = 1
),
enrollment_candidates AS (
  SELECT district_code, class_id, user_id, 'student' AS role, school_id, 0 AS b, line_id FROM hr_students
  UNION ALL
  SELECT district_code, class_id, teacher, 'teacher', school_id, 1, line_id FROM hr_classes WHERE teacher IS NOT NULL
  UNION ALL
  SELECT district_code, class_id, student_key, 'student', school_number, 2, line_id FROM subj
  UNION ALL
  SELECT b.district_code, b.blend_id, t.teacher, 'teacher', b.school_id, 3, 0
  FROM blends b JOIN co_teachers t ON t.district_code = b.district_code AND t.blend_id = b.blend_id
  WHERE b.district_code IN (SELECT DISTINCT district_code FROM subj)
  UNION ALL
  SELECT district_code, class_id, teacher, 'teacher', school_number, 4, line_id FROM subj
  WHERE NOT is_blend AND teacher <> ''
),
all_enrollments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY class_id, user_id, role ORDER BY b, line_id) AS rn
    FROM enrollment_candidates) WHERE rn = 1
)
