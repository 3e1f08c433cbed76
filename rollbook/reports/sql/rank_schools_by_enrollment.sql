SELECT
    e.school_year,
    row_number() OVER (PARTITION BY e.school_year ORDER BY count(*) DESC, school_id) AS position,
    school_id, org_name AS school_name, count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM stays e
JOIN org_versions ON org_kind = 'school' AND org_id = school_id AND is_latest
WHERE e.school_year IS NOT NULL
GROUP BY e.school_year, school_id, org_name
QUALIFY position <= 25
