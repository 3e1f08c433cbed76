-- Enrollments with the versions that hold their record start.
SELECT
    e.*,
    (
        SELECT max(v.start_date) FROM student_periods v
        WHERE v.person = e.person AND e.record_start BETWEEN v.start_date AND v.last_day
    ) AS student_version,
    l.start_date AS lea_version, l.parent_id AS ieu_id, s.start_date AS school_version
FROM stays e
LEFT JOIN org_versions l
    ON l.org_kind = 'lea' AND l.org_id = lea_id AND e.record_start BETWEEN l.start_date AND l.last_day
LEFT JOIN org_versions s
    ON s.org_kind = 'school' AND s.org_id = school_id AND e.record_start BETWEEN s.start_date AND s.last_day
