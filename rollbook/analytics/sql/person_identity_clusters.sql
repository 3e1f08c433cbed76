WITH RECURSIVE named AS (
    SELECT DISTINCT
        student_id, nullif(upper(rtrim(first_name)), '') AS given, nullif(upper(rtrim(last_name)), '') AS surname,
        nullif(birthdate, DATE '1900-01-01') AS born
    FROM (
        SELECT student_id, first_name, last_name, birthdate FROM stays
        UNION ALL
        SELECT student_id, first_name, last_name, birthdate FROM terms
    )
    WHERE student_id <> '9999999999'
), links AS (
    SELECT a.student_id AS one, b.student_id AS other FROM named a JOIN named b USING (given, surname, born)
), reach AS (
    SELECT student_id, student_id AS reached FROM named
    UNION
    SELECT student_id, other FROM reach JOIN links ON one = reached
)
SELECT student_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
