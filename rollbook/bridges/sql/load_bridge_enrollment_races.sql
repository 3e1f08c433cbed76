SELECT DISTINCT
    enrollment_id,
    CASE
        WHEN race_type IS NOT NULL THEN c.standard
        WHEN hispanic THEN 'HispanicorLatinoEthnicity'
        ELSE 'RaceAndEthnicityUnknown'
    END AS race
FROM stays e
LEFT JOIN race_rows r
    ON r.stay_key = e.stay_key AND r.collection_name = e.collection_name
    AND r.record_start IS NOT DISTINCT FROM e.record_start
LEFT JOIN codes c ON c.domain = 'REFRACE' AND c.school_year = e.school_year AND c.code = race_type
WHERE race_type IS NULL OR c.standard IS NOT NULL
