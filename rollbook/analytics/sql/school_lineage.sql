WITH RECURSIVE schools AS (
    SELECT org_id, prior_id FROM org_versions WHERE org_kind = 'school' AND is_latest
), descent AS (
    SELECT org_id, org_id AS origin_id, 0 AS hops
    FROM schools s
    WHERE NOT EXISTS (FROM schools former WHERE former.org_id = s.prior_id)
    UNION ALL
    SELECT s.org_id, origin_id, hops + 1 FROM descent d JOIN schools s ON s.prior_id = d.org_id
)
SELECT org_id AS school_id, origin_id, hops, origin_id IS NULL AS looped
FROM schools
LEFT JOIN descent USING (org_id)
