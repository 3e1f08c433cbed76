-- Disciplinary actions with their enrollment key and their five status attributes mapped together.
SELECT
    d.* EXCLUDE (action_taken, removal_method, interim_removal, interim_reason, services_after_removal),
    [coalesce(upper(rtrim(part)), '') FOR part IN [student_id, lea_id, school_id]] AS stay_key,
    (d.action_taken IS NULL OR a.standard IS NOT NULL)
        AND (d.removal_method IS NULL OR m.standard IS NOT NULL)
        AND (d.interim_removal IS NULL OR i.standard IS NOT NULL)
        AND (d.interim_reason IS NULL OR r.standard IS NOT NULL) AS all_mapped,
    coalesce(CASE WHEN all_mapped THEN a.standard END, 'MISSING') AS action_taken,
    coalesce(CASE WHEN all_mapped THEN m.standard END, 'MISSING') AS removal_method,
    coalesce(CASE WHEN all_mapped THEN i.standard END, 'MISSING') AS interim_removal,
    coalesce(CASE WHEN all_mapped THEN r.standard END, 'MISSING') AS interim_reason,
    CASE
        WHEN all_mapped AND d.services_after_removal THEN 'Yes'
        WHEN all_mapped AND NOT d.services_after_removal THEN 'No'
        ELSE 'MISSING'
    END AS services_after_removal,
    coalesce(a.standard, 'MISSING') AS action_alone
FROM discipline d
LEFT JOIN codes a
    ON a.domain = 'REFDISCIPLINARYACTIONTAKEN' AND a.school_year = d.school_year
    AND a.code = upper(rtrim(d.action_taken))
LEFT JOIN codes m
    ON m.domain = 'REFDISCIPLINEMETHODOFCWD' AND m.school_year = d.school_year
    AND m.code = upper(rtrim(d.removal_method))
LEFT JOIN codes i
    ON i.domain = 'REFIDEAINTERIMREMOVAL' AND i.school_year = d.school_year
    AND i.code = upper(rtrim(d.interim_removal))
LEFT JOIN codes r
    ON r.domain = 'REFIDEAINTERIMREMOVALREASON' AND r.school_year = d.school_year
    AND r.code = upper(rtrim(d.interim_reason))
