-- The members of the option dimensions, without their ids.
SELECT nullif(domain, '') AS domain, code, first_year >= 2023 AS added_later
FROM option_sets
WHERE compared <> 'MISSING'
UNION
SELECT nullif(upper(rtrim(table_name)), ''), 'MISSING', false FROM code_crosswalk
