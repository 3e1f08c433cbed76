SELECT
    first_row_id, stay_key[1] AS student_id, nullif(stay_key[2], '') AS lea_id,
    nullif(stay_key[3], '') AS school_id, school_year, row_count AS race_rows, race
FROM race_groups
