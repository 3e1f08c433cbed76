-- One row per status of a status row and per special education spell, with its flag as a word.
-- Among qualifying rows, the best has the highest precedence.
SELECT
    stay_key,
    status,
    row_id,
    CASE flag WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'MISSING' END AS word,
    first_day,
    coalesce(ended, DATE '2026-12-31') AS last_day,
    row_number() OVER (ORDER BY first_day NULLS FIRST, row_id DESC) AS precedence
FROM (
    SELECT stay_key, status_id AS row_id, each.*
    FROM status_rows, (VALUES
        ('economic', economic, economic_start, economic_end),
        ('english_learner', english_learner, english_learner_start, english_learner_end),
        ('homeless', homeless, homeless_start, homeless_end),
        ('migrant', migrant, migrant_start, migrant_end),
        ('foster', foster, foster_start, foster_end),
        ('section504', section504, section504_start, section504_end),
        ('immigrant', immigrant, immigrant_start, immigrant_end)
    ) AS each(status, flag, first_day, ended)
    UNION ALL
    SELECT stay_key, participation_id, 'idea', idea_indicator, begin_date, end_date
    FROM spells
    WHERE program_kind = 'special_ed'
)
