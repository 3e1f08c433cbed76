WITH flag(word, number) AS (VALUES ('Yes', 1), ('No', 0), ('MISSING', -1))
SELECT
    y.school_year::INTEGER AS school_year,
    e.word AS economic, e.number AS economic_map,
    d.word AS direct_certification, d.number AS direct_certification_map,
    food.code AS food_eligibility, c.input_code AS food_eligibility_map
FROM flag e, flag d, (SELECT DISTINCT school_year FROM code_crosswalk) y, (
    SELECT code FROM option_sets WHERE domain = 'REFFOODSERVICEELIGIBILITY' UNION SELECT 'MISSING'
) food
LEFT JOIN code_crosswalk c
    ON upper(rtrim(c.table_name)) = 'REFFOODSERVICEELIGIBILITY' AND c.school_year = y.school_year
    AND upper(rtrim(c.output_code)) = upper(rtrim(food.code))
