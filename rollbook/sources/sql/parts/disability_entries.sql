-- The listed disabilities of special education spells, translated under the spell's year.
SELECT d.*, c.standard
FROM (
    SELECT
        participation_id, stay_key, collection_name, school_year,
        unnest(disabilities, recursive := true),
        generate_subscripts(disabilities, 1) AS place
    FROM spells
    WHERE program_kind = 'special_ed'
) d
LEFT JOIN codes c
    ON c.domain = 'REFIDEADISABILITYTYPE' AND c.school_year = d.school_year
    AND c.code = upper(rtrim(disability_type))
