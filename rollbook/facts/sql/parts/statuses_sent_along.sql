-- The first status row of each enrollment's own record, with its flags as words.
SELECT
    enrollment_id,
    CASE COLUMNS('^(economic|english_learner|homeless|migrant|foster|immigrant)$')
        WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'MISSING'
    END AS "\1",
    english_learner_start
FROM stays e
LEFT JOIN status_rows s
    ON s.stay_key = e.stay_key AND s.collection_name = e.collection_name
    AND s.record_start IS NOT DISTINCT FROM e.record_start
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY status_id) = 1
