SELECT
    school_year::INTEGER AS school_year, crosswalk_id AS source_id, false AS copied,
    table_name, table_filter, input_code, output_code
FROM code_crosswalk
UNION ALL
SELECT lacking.school_year, crosswalk_id, true, table_name, table_filter, input_code, output_code
FROM code_crosswalk c, (
    SELECT school_year FROM org_rows WHERE org_kind = 'sea' AND school_year IS NOT NULL
    EXCEPT
    SELECT school_year FROM code_crosswalk
) lacking
WHERE c.school_year = (SELECT max(school_year) FROM code_crosswalk)
