-- Enrollments of the school years that the warehouse holds, with their reporting race.
SELECT
    e.*,
    CASE WHEN hispanic THEN 'HispanicorLatinoEthnicity' ELSE coalesce(g.race, 'MISSING') END AS race,
    make_date(school_year - 1, 10, 1) AS october_first,
    make_date(school_year - 1, 12, 1) AS december_first,
    make_date(school_year - 1, 7, 1) AS year_start,
    make_date(school_year, 6, 30) AS year_end
FROM stays e
LEFT JOIN race_groups g USING (stay_key, school_year)
WHERE school_year BETWEEN 1900 AND 2100
