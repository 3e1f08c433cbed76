SELECT
    school_id, date_trunc('week', incident_date)::DATE AS week_start, count(*) AS actions,
    count(DISTINCT incident_id) AS incidents, count(DISTINCT student_id) AS students,
    count(*) FILTER (action_alone IN ('OutOfSchoolSuspension', 'Expulsion')) AS removals
FROM (
    SELECT DISTINCT
        stay_key[1] AS student_id, stay_key[3] AS school_id, upper(rtrim(incident_id)) AS incident_id,
        incident_date, action_alone
    FROM actions
)
WHERE student_id <> '' AND school_id <> '' AND incident_id <> '' AND incident_date IS NOT NULL
GROUP BY ALL
