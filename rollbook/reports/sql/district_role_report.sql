WITH facts AS (
    SELECT 'load_fact_program_participations' AS job, enrollment_id, school_year, ieu_id
    FROM load_fact_program_participations
    UNION ALL
    SELECT job, enrollment_id, school_year, ieu_id
    FROM (
        SELECT 'load_fact_course_sections' AS job, enrollment_id FROM load_fact_course_sections
        UNION ALL SELECT 'load_fact_special_education', enrollment_id FROM load_fact_special_education
        UNION ALL SELECT 'load_fact_seclusions_restraints', enrollment_id FROM load_fact_seclusions_restraints
    ) JOIN recorded_stays USING (enrollment_id)
    UNION ALL BY NAME
    SELECT
        'load_fact_enrollments' AS job, enrollment_id, school_year, ieu_id,
        lea_version AS lea_day, attendance_version AS attendance_day, DATE '1900-01-01' AS default_day
    FROM load_fact_enrollments JOIN stays USING (enrollment_id)
), named AS (
    SELECT
        job, student_id, CASE WHEN f.school_year BETWEEN 1900 AND 2100 THEN f.school_year END AS fact_year,
        unnest(['accountability', 'attendance', 'funding', 'graduation', 'iep', 'ieu']) AS role,
        unnest([lea_id, lea_attendance_id, lea_funding_id, lea_graduation_id, lea_iep_id, ieu_id]) AS id,
        unnest([lea_day, attendance_day]) AS own_day, coalesce(record_start, default_day) AS record_day
    FROM facts f JOIN stays USING (enrollment_id)
)
SELECT
    job, fact_year AS school_year, role, o.org_id, o.start_date AS org_version,
    count(*) AS facts, count(DISTINCT student_id) AS students
FROM named
LEFT JOIN org_versions o
    ON o.org_kind = CASE role WHEN 'ieu' THEN 'ieu' ELSE 'lea' END AND o.org_id = upper(rtrim(id))
    AND coalesce(own_day, record_day) BETWEEN o.start_date AND o.last_day
GROUP BY ALL
