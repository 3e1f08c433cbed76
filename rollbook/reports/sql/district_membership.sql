SELECT
    m.school_year, lea_id, org_name AS lea_name, grade_level, race,
    count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM load_membership_counts m
LEFT JOIN org_versions
    ON org_kind = 'lea' AND org_id = lea_id AND make_date(m.school_year - 1, 10, 1) BETWEEN start_date AND last_day
GROUP BY ALL
