WITH enrolled AS (
    SELECT school_year, school_id, count(DISTINCT student_id) AS students
    FROM yearly_stays
    WHERE december_first BETWEEN entry_date AND last_day
    GROUP BY ALL
), held AS (
    FROM posts
    WHERE school_year BETWEEN 1900 AND 2100
        AND count_date BETWEEN assignment_start AND coalesce(assignment_end, DATE '2026-12-31')
), teaching AS (
    SELECT school_year, school_id, count(DISTINCT staff_id) AS teachers, sum(fte) AS fte
    FROM (
        SELECT p.*
        FROM held p
        JOIN codes c
            ON c.domain = 'REFK12STAFFCLASSIFICATION' AND c.school_year = p.school_year
            AND c.code = upper(rtrim(classification))
        WHERE staff_id IS NOT NULL AND c.standard IN ('ElementaryTeacher', 'SecondaryTeacher')
        QUALIFY assignment_id = max(assignment_id) OVER (
            PARTITION BY p.school_year, school_id, staff_id, assignment_start
        )
    )
    GROUP BY ALL
)
SELECT
    school_year, school_id, coalesce(students, 0) AS students, coalesce(teachers, 0) AS teachers,
    coalesce(fte, 0)::DECIMAL(18, 4) AS teacher_fte,
    CASE WHEN fte > 0 THEN coalesce(students, 0) / fte::DOUBLE END AS ratio
FROM (SELECT school_year, school_id FROM enrolled UNION SELECT school_year, school_id FROM held)
LEFT JOIN enrolled USING (school_year, school_id)
LEFT JOIN teaching USING (school_year, school_id)
WHERE school_id IS NOT NULL
