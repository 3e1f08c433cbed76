-- Every listed address with its standard type. Among qualifying ones, the best has the highest precedence.
SELECT
    a.*,
    upper(rtrim(c.standard)) AS kind,
    row_number() OVER (ORDER BY start_date NULLS FIRST, place DESC) AS precedence
FROM (
    SELECT org_row_id, school_year, unnest(addresses, recursive := true), generate_subscripts(addresses, 1) AS place
    FROM org_rows
) a
JOIN codes c
    ON c.domain = 'REFORGANIZATIONLOCATIONTYPE' AND c.school_year = a.school_year
    AND c.code = upper(rtrim(address_type))
