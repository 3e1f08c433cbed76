WITH rated AS (
    SELECT school_year, lea_id, school_id, baseline_rating, exit_rating, s.*
    FROM load_fact_special_education JOIN stays USING (enrollment_id) JOIN statuses_sent_along s USING (enrollment_id)
    WHERE baseline_rating BETWEEN 1 AND 7 AND exit_rating BETWEEN 1 AND 7
    QUALIFY row_number() OVER (
        PARTITION BY school_year, student_id ORDER BY participation_id DESC, enrollment_id DESC
    ) = 1
)
SELECT
    school_year, report_level, org_id, subgroup, count(*) AS students,
    count(*) FILTER (exit_rating > baseline_rating) AS improved,
    avg(baseline_rating) AS mean_baseline, avg(exit_rating) AS mean_exit
FROM rated,
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id),
    (VALUES
        ('ALL', 'Yes'), ('economic', economic), ('english_learner', english_learner), ('homeless', homeless),
        ('migrant', migrant), ('foster', foster), ('immigrant', immigrant)
    ) AS subgroups(subgroup, word)
WHERE org_id IS NOT NULL AND word = 'Yes'
GROUP BY ALL
