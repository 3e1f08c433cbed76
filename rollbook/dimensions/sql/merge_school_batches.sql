WITH delivered AS (
    SELECT *, CASE WHEN run_datetime < TIMESTAMP '2022-07-01' THEN 1 ELSE 2 END AS batch
    FROM org_rows
    WHERE org_kind = 'school' AND org_id IS NOT NULL AND record_start IS NOT NULL
    QUALIFY org_row_id = max(org_row_id) OVER (PARTITION BY org_id, record_start, batch)
), earlier AS (
    SELECT
        org_id, record_start, true AS was_stored,
        coalesce(lead(record_start) OVER (PARTITION BY org_id ORDER BY record_start) - 1, record_end) AS end_before
    FROM delivered
    WHERE batch = 1
)
SELECT
    org_id, record_start AS start_date, org_name,
    CASE WHEN batch = 1 THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action,
    end_before,
    coalesce(lead(record_start) OVER (PARTITION BY org_id ORDER BY record_start) - 1, record_end) AS end_date
FROM (FROM delivered QUALIFY batch = max(batch) OVER (PARTITION BY org_id, record_start))
LEFT JOIN earlier USING (org_id, record_start)
