-- The standard codes of each domain, as first spelled.
SELECT
    upper(rtrim(table_name)) AS domain,
    upper(rtrim(output_code)) AS compared,
    arg_min(output_code, crosswalk_id) AS code,
    min(school_year) AS first_year
FROM code_crosswalk
WHERE output_code IS NOT NULL
GROUP BY ALL
