SELECT
    s.school_year::INTEGER AS school_year, nullif(upper(rtrim(school_id)), '') AS school_id,
    o.start_date AS school_version, coalesce(c.standard, 'MISSING') AS course_level,
    count(*) AS seats, count(*) FILTER (exit_date IS NULL) AS open_seats
FROM course_section s
LEFT JOIN org_versions o
    ON org_kind = 'school' AND org_id = upper(rtrim(school_id)) AND entry_date BETWEEN o.start_date AND o.last_day
LEFT JOIN codes c
    ON c.domain = 'REFCOURSELEVELCHARACTERISTIC' AND c.school_year = s.school_year
    AND c.code = upper(rtrim(s.course_level))
GROUP BY ALL
