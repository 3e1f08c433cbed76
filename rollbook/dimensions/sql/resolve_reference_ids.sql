WITH ids AS (
    SELECT domain, upper(rtrim(output_code)) AS standard, min(crosswalk_id) AS id
    FROM code_crosswalk,
        unnest([upper(rtrim(table_name)), upper(rtrim(table_name)) || '/' || rtrim(table_filter)]) AS named(domain)
    GROUP BY ALL
)
SELECT
    org_row_id,
    (SELECT id FROM ids WHERE domain = type_domain AND ids.standard = upper(rtrim(standard_type))) AS type_ref,
    (SELECT id FROM ids WHERE domain = status_domain AND ids.standard = upper(rtrim(status))) AS status_ref,
    (SELECT id FROM ids WHERE domain = 'REFSTATE' AND ids.standard = upper(rtrim(c.standard))) AS state_ref
FROM described_org_rows o
LEFT JOIN codes c
    ON c.domain = 'REFSTATE' AND c.school_year = o.school_year AND c.code = upper(rtrim(state_code))
