SELECT
    school_year, state_code, race, ethnicity, sex,
    count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM placed_stays
GROUP BY ALL
