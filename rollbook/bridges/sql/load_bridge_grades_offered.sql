WITH offered AS (
    SELECT org_id, parent_id, start_date, c.standard AS grade_level
    FROM (SELECT *, unnest(grades_offered) AS sent FROM org_versions WHERE org_kind = 'school') s
    JOIN codes c
        ON c.domain = 'REFGRADELEVEL/000131' AND c.school_year = s.school_year AND c.code = upper(rtrim(sent))
)
SELECT 'school' AS org_kind, org_id, start_date AS version, grade_level FROM offered
UNION
SELECT 'lea', l.org_id, l.start_date, grade_level
FROM offered s
JOIN org_versions l
    ON l.org_kind = 'lea' AND l.org_id = s.parent_id AND s.start_date BETWEEN l.start_date AND l.last_day
