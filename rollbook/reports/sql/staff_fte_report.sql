WITH distinct_posts AS (
    SELECT s.*, lea_id, school_id
    FROM load_fact_staff_counts s JOIN posts USING (assignment_id)
    QUALIFY assignment_id = max(assignment_id) OVER (
        PARTITION BY s.school_year, s.staff_id, lea_id, school_id, s.classification, assignment_start
    )
)
SELECT
    school_year, report_level, org_id, classification, count(DISTINCT staff_id) AS staff,
    count(*) AS posts, coalesce(sum(fte), 0)::DECIMAL(18, 4) AS fte
FROM distinct_posts,
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id)
WHERE org_id IS NOT NULL
GROUP BY ALL
