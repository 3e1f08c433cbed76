-- The versions of all organizations. Authorizer and manager rows need a mapped type.
SELECT
    *,
    record_start AS start_date,
    coalesce(
        lead(record_start) OVER (PARTITION BY org_kind, org_id ORDER BY record_start) - 1, record_end
    ) AS end_date,
    coalesce(end_date, DATE '2026-12-31') AS last_day,
    record_start = max(record_start) OVER (PARTITION BY org_kind, org_id) AS is_latest
FROM (
    SELECT *
    FROM described_org_rows
    WHERE org_id IS NOT NULL AND record_start IS NOT NULL
        AND (org_kind NOT IN ('authorizer', 'manager') OR standard_type IS NOT NULL)
    QUALIFY org_row_id = max(org_row_id) OVER (PARTITION BY org_kind, org_id, record_start)
)
