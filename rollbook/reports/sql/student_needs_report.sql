WITH needs AS (
    SELECT
        e.school_year, e.student_id, u.org_id AS ieu_id,
        CASE WHEN lea_version IS NOT NULL THEN e.lea_id END AS lea_id,
        CASE WHEN school_version IS NOT NULL THEN e.school_id END AS school_id,
        meals.standard AS meals, housing.standard AS housing, tongue.standard AS tongue,
        CASE WHEN s.food_eligibility IS NULL OR meals.standard IS NOT NULL THEN direct_certification END AS certified,
        CASE WHEN s.homeless_residence IS NULL OR housing.standard IS NOT NULL THEN homeless_unaccompanied END AS alone
    FROM load_fact_enrollments f
    JOIN stays e USING (enrollment_id)
    LEFT JOIN org_versions u
        ON u.org_kind = 'ieu' AND u.org_id = f.ieu_id
        AND coalesce(e.record_start, DATE '1900-01-01') BETWEEN u.start_date AND u.last_day
    LEFT JOIN status_rows s
        ON s.stay_key = e.stay_key AND s.collection_name = e.collection_name
        AND s.record_start IS NOT DISTINCT FROM e.record_start
    LEFT JOIN codes meals
        ON meals.domain = 'REFFOODSERVICEELIGIBILITY' AND meals.school_year = e.school_year
        AND meals.code = upper(rtrim(s.food_eligibility))
    LEFT JOIN codes housing
        ON housing.domain = 'REFHOMELESSNIGHTTIMERESIDENCE' AND housing.school_year = e.school_year
        AND housing.code = upper(rtrim(s.homeless_residence))
    LEFT JOIN codes tongue
        ON tongue.domain = 'REFLANGUAGE' AND tongue.school_year = e.school_year
        AND tongue.code = upper(rtrim(s.native_language))
    WHERE e.school_year BETWEEN 1900 AND 2100
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY status_id) = 1
)
SELECT
    school_year, report_level, org_id, category, coalesce(sent, 'MISSING') AS value,
    count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM needs,
    (VALUES ('sea', 'ALL'), ('ieu', ieu_id), ('lea', lea_id), ('school', school_id)) AS levels(report_level, org_id),
    (VALUES
        ('food_eligibility', meals),
        ('direct_certification', CASE certified WHEN true THEN 'Yes' WHEN false THEN 'No' END),
        ('homeless_residence', housing),
        ('homeless_unaccompanied', CASE alone WHEN true THEN 'Yes' WHEN false THEN 'No' END),
        ('native_language', tongue)
    ) AS categories(category, sent)
WHERE org_id IS NOT NULL
GROUP BY ALL
