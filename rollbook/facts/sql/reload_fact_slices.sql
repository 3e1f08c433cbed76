SELECT
    school_year, nullif(collection_name, '') AS collection_name, count(*) AS row_count,
    count(DISTINCT student_id) AS students, max(enrollment_id) AS last_id
FROM stays
WHERE (run_datetime < TIMESTAMP '2023-07-01' OR school_year IN (2023, 2024))
    AND NOT contains(collection_name, 'DSCP')
GROUP BY ALL
