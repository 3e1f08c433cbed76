WITH distinct_removals AS (
    SELECT d.school_year, e.student_id, e.lea_id, e.school_id, idea, d.duration
    FROM load_fact_disciplines d JOIN stays e USING (enrollment_id) JOIN discipline sent USING (discipline_id)
    WHERE d.action_taken IN ('OutOfSchoolSuspension', 'Expulsion')
    QUALIFY discipline_id = max(discipline_id) OVER (
        PARTITION BY d.school_year, stay_key, coalesce(upper(rtrim(incident_id)), ''), incident_date,
            d.action_taken, action_start
    )
), removed AS (
    SELECT
        school_year, report_level, org_id, student_id, bool_or(idea = 'Yes') AS served,
        count(*) AS times, sum(duration) AS days_out, count(duration) = count(*) AS complete
    FROM distinct_removals,
        (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id)
    WHERE org_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    school_year, report_level, org_id,
    CASE WHEN served THEN 'Yes' ELSE 'No' END AS idea,
    CASE WHEN days_out > 10 THEN 'LONG' WHEN complete THEN 'SHORT' ELSE 'MISSING' END AS removal_length,
    count(*) AS students, sum(times)::BIGINT AS removals, sum(days_out)::DECIMAL(20, 2) AS days
FROM removed
GROUP BY ALL
