SELECT race, ethnicity, sum(enrollments)::BIGINT AS total_students
FROM demographics_summary
WHERE school_year = 2023 AND state_code = 'ZZ'
GROUP BY ALL
