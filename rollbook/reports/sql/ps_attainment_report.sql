WITH graduated AS (
    FROM stay_outcomes
    WHERE student_id IS NOT NULL AND diploma IS NOT NULL AND exit_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY exit_date, enrollment_id) = 1
), results AS (
    FROM college_records
    WHERE record_kind = 'term'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY student_id, institution_id, entry_date)
)
SELECT
    school_year, lea_id, count(*) AS graduates,
    count(*) FILTER (EXISTS (
        FROM terms t WHERE t.student_id = g.student_id AND t.entry_date - g.exit_date BETWEEN 1 AND 487
    )) AS entered,
    count(*) FILTER (EXISTS (
        FROM college_records r
        WHERE r.student_id = g.student_id AND record_kind = 'award' AND award_date > g.exit_date
    )) AS awarded,
    coalesce(sum((
        SELECT sum(credits) FROM results r WHERE r.student_id = g.student_id AND r.entry_date > g.exit_date
    )), 0)::DECIMAL(20, 2) AS credits
FROM graduated g
GROUP BY school_year, lea_id
