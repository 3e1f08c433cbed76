WITH judged AS (
    SELECT
        enrollment_id, lea_id, nullif(collection_name, '') AS collection_name,
        run_datetime < DATE '2023-01-01' AS is_early,
        fte < 0
            OR school_year NOT BETWEEN 1990 AND 2050
            OR lea_id IS NOT NULL AND lea_id NOT IN (SELECT org_id FROM org_versions WHERE org_kind = 'lea')
            OR school_id IS NOT NULL
            AND school_id NOT IN (SELECT org_id FROM org_versions WHERE org_kind = 'school') AS offends
    FROM stays
)
SELECT
    lea_id, collection_name,
    count(*) AS offered,
    count(*) FILTER (offends) AS violations,
    min(enrollment_id) FILTER (offends) AS first_id,
    CASE WHEN violations = 0 THEN 'ACCEPTED' ELSE 'REJECTED' END AS status,
    CASE
        WHEN violations = 0 THEN offered
        WHEN count(*) FILTER (is_early AND offends) = 0 THEN count(*) FILTER (is_early)
        ELSE 0
    END AS stored_rows
FROM judged
GROUP BY lea_id, collection_name
