-- The last sound line of each id, with every value also read as text and as a timestamp.
SELECT
    source_table,
    try_cast(vals[1] AS BIGINT) AS id,
    vals,
    [nullif(trim(nullif(val, 'NULL'), ' '), '') FOR val IN vals] AS texts,
    [
        CASE WHEN regexp_full_match(val, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?)?')
            AND NOT starts_with(val, '0000') THEN try_cast(val AS TIMESTAMP) END
        FOR val IN vals
    ] AS times
FROM data_lines
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY source_table, id)
