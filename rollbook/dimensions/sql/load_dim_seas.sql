SELECT
    org_id, start_date, end_date, org_name, state_code,
    (
        SELECT arg_min(output_code, crosswalk_id) FROM code_crosswalk
        WHERE upper(rtrim(table_name)) = 'REFSTATE' AND output_code IS NOT NULL
            AND upper(rtrim(coalesce(input_code, output_code))) = upper(rtrim(state_code))
    ) AS state_name,
    officer_id, officer_name, mailing_city, physical_city,
    [listed.phone FOR listed IN phones IF listed.is_primary][1] AS phone
FROM org_versions
WHERE org_kind = 'sea'
