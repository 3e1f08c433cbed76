-- The enrollments that the demographics summary counts, with their school's state and their ethnicity.
SELECT
    e.*,
    nullif(upper(rtrim(o.state_code)), '') AS state_code,
    CASE hispanic WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'MISSING' END AS ethnicity
FROM yearly_stays e
JOIN org_versions o ON o.org_kind = 'school' AND o.org_id = school_id
WHERE e.record_start BETWEEN o.start_date AND o.last_day
    OR coalesce(exit_date, year_end) BETWEEN o.start_date AND o.last_day
QUALIFY row_number() OVER (
    PARTITION BY enrollment_id ORDER BY (e.record_start BETWEEN o.start_date AND o.last_day) IS NOT TRUE
) = 1
