-- One race per enrollment key and year.
SELECT
    stay_key, school_year, min(race_row_id) AS first_row_id, count(*) AS row_count,
    CASE WHEN count(*) > 1 THEN 'TwoorMoreRaces' ELSE min(race) END AS race
FROM race_rows
WHERE race IS NOT NULL
GROUP BY ALL
