SELECT
    date_value, day(date_value) AS day_of_month, dayofweek(date_value) + 1 AS day_of_week,
    dayofyear(date_value) AS day_of_year, month(date_value) AS month_number,
    monthname(date_value) AS month_name, year(date_value) AS calendar_year,
    year(date_value + INTERVAL 6 MONTH) AS submission_year,
    (SELECT count(*) FROM k12_enrollment WHERE entry_date = date_value) AS entries
FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY))::DATE AS date_value)
UNION ALL
SELECT DATE '1900-01-01', -1, -1, -1, -1, 'MISSING', -1, -1, count(*)
FROM k12_enrollment
WHERE (year(entry_date) BETWEEN 2000 AND 2050) IS NOT TRUE
