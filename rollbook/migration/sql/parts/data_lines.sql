-- Every data line with its unquoted values and, if it is not sound, the reason.
WITH split AS (
    SELECT
        *,
        [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS vals
    FROM migration_extract
    WHERE line_no > 1 AND source_table IN ('schools', 'students', 'enrollments')
)
SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
        WHEN len(vals) <> CASE source_table WHEN 'students' THEN 6 ELSE 8 END THEN 'field_count'
        WHEN NOT regexp_full_match(vals[1], '[0-9]{1,18}') THEN 'bad_key'
        WHEN source_table = 'enrollments'
            AND NOT list_bool_and([regexp_full_match(val, '[0-9]{1,18}|NULL') FOR val IN vals[2:5]])
            THEN 'bad_integer'
    END AS reason
FROM split
