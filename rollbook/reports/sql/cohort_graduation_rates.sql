WITH ordered AS (
    SELECT
        *,
        first_value(cohort_graduation_year::INTEGER) OVER (
            PARTITION BY student_id ORDER BY entry_date, enrollment_id
        ) AS cohort_year,
        row_number() OVER (PARTITION BY student_id ORDER BY entry_date DESC, enrollment_id DESC) = 1 AS is_last
    FROM stay_outcomes
    WHERE student_id IS NOT NULL AND entry_date IS NOT NULL
        AND regexp_full_match(cohort_graduation_year, '[0-9]{4}')
), pupils AS (
    SELECT
        *,
        count(diploma) FILTER (school_year <= cohort_year) OVER (PARTITION BY student_id) > 0 AS graduated
    FROM ordered
    QUALIFY is_last
)
SELECT
    cohort_year, lea_id, count(*) AS cohort_size, count(*) FILTER (graduated) AS graduates,
    count(*) FILTER (NOT graduated AND outcome = 'Dropout') AS dropouts,
    graduates / cohort_size AS graduation_rate
FROM pupils
WHERE graduated OR coalesce(outcome, '') NOT IN ('Transfer', 'MovedAway')
GROUP BY cohort_year, lea_id
