WITH rebuilt AS (
    SELECT
        refresh_no,
        struct_pack(school_year, state_code, race, ethnicity, sex) AS cell,
        count(*) AS enrollments,
        count(DISTINCT student_id) AS students
    FROM placed_stays, unnest([1, 2, 3]) AS each(refresh_no)
    WHERE CASE refresh_no
        WHEN 1 THEN run_datetime IS NULL OR run_datetime < DATE '2024-01-01'
        WHEN 2 THEN true
        ELSE NOT (school_year = 2024 AND contains(collection_name, 'DSCP'))
    END
    GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE (refresh_no + 1 AS refresh_no) FROM rebuilt WHERE refresh_no < 3
)
SELECT
    coalesce(a.refresh_no, b.refresh_no) AS refresh_no,
    unnest(coalesce(a.cell, b.cell)),
    CASE
        WHEN b.cell IS NULL THEN 'inserted'
        WHEN a.cell IS NULL THEN 'deleted'
        WHEN (a.enrollments, a.students) = (b.enrollments, b.students) THEN 'kept'
        ELSE 'updated'
    END AS action,
    coalesce(a.enrollments, 0) AS enrollments,
    coalesce(a.students, 0) AS students
FROM rebuilt a
FULL JOIN earlier b ON a.refresh_no = b.refresh_no AND a.cell IS NOT DISTINCT FROM b.cell
