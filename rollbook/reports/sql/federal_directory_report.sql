WITH funds AS (
    SELECT
        school_year, org_kind, org_id, version,
        sum(allocation)::BIGINT AS allocation,
        sum(title_i_allocation)::BIGINT AS title_i_allocation,
        sum(parental_funds)::BIGINT AS parental_funds
    FROM load_fact_organization_counts
    GROUP BY ALL
),
described AS (
    SELECT
        'lea' AS org_kind, org_id, start_date AS version, org_name, NULL AS parent_id,
        lea_type AS org_type, status, charter_status AS charter, mailing_city, physical_city, out_of_state
    FROM load_dim_leas
    UNION ALL
    SELECT
        'school', org_id, start_date, org_name, lea_id,
        school_type, status, charter, mailing_city, physical_city, out_of_state
    FROM load_dim_schools
),
offered AS (
    SELECT org_kind, org_id, version, string_agg(grade_level, ',' ORDER BY grade_level) AS grades
    FROM load_bridge_grades_offered
    GROUP BY ALL
)
SELECT school_year, described.*, grades, allocation, title_i_allocation, parental_funds
FROM described
JOIN funds USING (org_kind, org_id, version)
LEFT JOIN offered USING (org_kind, org_id, version)
