SELECT
    year(entry_date + INTERVAL 6 MONTH) AS entry_year,
    grade_level,
    CASE
        WHEN years BETWEEN 1 AND 2 THEN '0TO2'
        WHEN years BETWEEN 3 AND 5 THEN '3TO5'
        WHEN years BETWEEN 6 AND 11 THEN '6TO11'
        WHEN years BETWEEN 12 AND 13 THEN '12TO13'
        WHEN years BETWEEN 14 AND 17 THEN '14TO17'
        WHEN years BETWEEN 18 AND 21 THEN '18TO21'
        WHEN years BETWEEN 22 AND 130 THEN 'ADULT'
        ELSE 'MISSING'
    END AS age_band,
    count(*) AS enrollments,
    avg(years) FILTER (years BETWEEN 1 AND 130) AS mean_age
FROM (SELECT *, year(age(entry_date, birthdate)) AS years FROM stays WHERE entry_date IS NOT NULL)
GROUP BY ALL
