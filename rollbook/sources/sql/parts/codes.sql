-- What each source code means in each year. A domain with several uses is also listed as NAME/use.
SELECT
    domain,
    school_year,
    upper(rtrim(coalesce(input_code, output_code))) AS code,
    arg_min(output_code, crosswalk_id) AS standard
FROM code_crosswalk,
    unnest([upper(rtrim(table_name)), upper(rtrim(table_name)) || '/' || rtrim(table_filter)]) AS named(domain)
WHERE output_code IS NOT NULL AND domain IS NOT NULL
GROUP BY ALL
