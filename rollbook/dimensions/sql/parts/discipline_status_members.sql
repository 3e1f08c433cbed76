-- The members of the discipline status dimension with their number of actions, without their ids.
WITH offered AS (
    SELECT domain, code FROM option_sets WHERE compared <> 'MISSING'
    UNION ALL
    SELECT NULL, 'MISSING'
), member AS (
    SELECT
        a.code AS action_taken, m.code AS removal_method, i.code AS interim_removal,
        r.code AS interim_reason, unnest(['Yes', 'No', 'MISSING']) AS services_after_removal
    FROM offered a, offered m, offered i, offered r
    WHERE (a.domain = 'REFDISCIPLINARYACTIONTAKEN') IS NOT FALSE
        AND (m.domain = 'REFDISCIPLINEMETHODOFCWD') IS NOT FALSE
        AND (i.domain = 'REFIDEAINTERIMREMOVAL') IS NOT FALSE
        AND (r.domain = 'REFIDEAINTERIMREMOVALREASON') IS NOT FALSE
)
SELECT member.*, count(discipline_id) AS actions
FROM member
LEFT JOIN actions USING (action_taken, removal_method, interim_removal, interim_reason, services_after_removal)
GROUP BY ALL
