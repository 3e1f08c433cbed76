WITH incidents AS (
    SELECT discipline_id, event_type, event_count, e.*
    FROM load_fact_seclusions_restraints f
    JOIN stays e USING (enrollment_id)
    JOIN discipline d USING (discipline_id)
    WHERE event_count > 0
    QUALIFY discipline_id = max(discipline_id) OVER (
        PARTITION BY e.school_year, e.student_id, e.school_id, coalesce(upper(rtrim(incident_id)), ''),
            f.incident_date, event_type
    )
), described AS (
    SELECT i.*, economic, homeless, migrant, idea_indicator
    FROM incidents i
    LEFT JOIN status_rows s ON s.stay_key = i.stay_key AND s.collection_name = i.collection_name
    LEFT JOIN spells p
        ON p.stay_key = i.stay_key AND p.collection_name = i.collection_name AND program_kind = 'special_ed'
    QUALIFY row_number() OVER (
        PARTITION BY discipline_id, event_type
        ORDER BY s.record_start DESC NULLS LAST, status_id, begin_date DESC NULLS LAST, participation_id
    ) = 1
)
SELECT
    school_year, report_level, org_id, event_type, subgroup,
    count(DISTINCT student_id) AS students, count(*) AS incidents, sum(event_count)::BIGINT AS events
FROM described,
    (VALUES ('sea', 'ALL'), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id),
    (VALUES
        ('ALL', true), ('economic', economic), ('homeless', homeless), ('migrant', migrant), ('idea', idea_indicator)
    ) AS subgroups(subgroup, belongs)
WHERE org_id IS NOT NULL AND belongs
GROUP BY ALL
