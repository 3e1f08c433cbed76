-- Each school's counts, and all its absence rates in ascending order.
SELECT
    school_year, upper(rtrim(school_id)) AS school_id, count(*) AS enrollments,
    count(*) FILTER (days_absent >= school_days * 0.1) AS chronic,
    list_sort(list(days_absent / school_days)) AS rates
FROM k12_enrollment
WHERE rtrim(school_id) <> '' AND school_year IS NOT NULL
    AND school_days > 0 AND days_absent BETWEEN 0 AND school_days
GROUP BY ALL
