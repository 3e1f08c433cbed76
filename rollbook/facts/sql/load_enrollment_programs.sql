WITH own_spells AS (
    SELECT
        enrollment_id, e.school_year AS enrolled_in, p.*,
        CASE WHEN year(begin_date) BETWEEN 2000 AND 2050 THEN begin_date END AS shown_start,
        CASE WHEN year(end_date) BETWEEN 2000 AND 2050 THEN end_date END AS shown_end
    FROM stays e
    JOIN spells p USING (stay_key, collection_name)
),
served AS (
    SELECT p.*, v.standard AS setting, x.standard AS reason
    FROM own_spells p
    LEFT JOIN codes v
        ON v.domain = 'REFIDEAENVIRONMENT' AND v.school_year = enrolled_in AND v.code = upper(rtrim(environment))
    LEFT JOIN codes x
        ON x.domain = 'REFSPECIALEDUCATIONEXITREASON' AND x.school_year = enrolled_in
        AND x.code = upper(rtrim(exit_reason))
    WHERE program_kind = 'special_ed' AND p.school_year = enrolled_in AND len(disabilities) > 0
        AND (environment IS NULL OR v.standard IS NOT NULL) AND (exit_reason IS NULL OR x.standard IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY begin_date DESC NULLS LAST, participation_id) = 1
),
taught AS (
    SELECT
        p.*, t.standard AS program, f.standard AS level,
        (program_type IS NULL OR t.standard IS NOT NULL) AND (proficiency IS NULL OR f.standard IS NOT NULL)
            AS all_mapped
    FROM own_spells p
    LEFT JOIN codes t
        ON t.domain = 'REFTITLEIIILANGUAGEINSTRUCTIONPROGRAMTYPE' AND t.school_year = enrolled_in
        AND t.code = upper(rtrim(program_type))
    LEFT JOIN codes f
        ON f.domain = 'REFPROFICIENCYSTATUS' AND f.school_year = enrolled_in AND f.code = upper(rtrim(proficiency))
    WHERE program_kind = 'title_iii'
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY begin_date DESC NULLS LAST, participation_id) = 1
),
best_entries AS (
    SELECT participation_id, is_primary, standard
    FROM disability_entries
    QUALIFY row_number() OVER (PARTITION BY participation_id, is_primary ORDER BY start_date DESC NULLS LAST, place) = 1
)
SELECT
    enrollment_id,
    coalesce(s.idea, 'MISSING') AS idea,
    coalesce(setting, 'MISSING') AS environment,
    coalesce(reason, 'MISSING') AS exit_reason,
    s.shown_start AS idea_start,
    s.shown_end AS idea_end,
    coalesce(main.standard, 'MISSING') AS primary_disability,
    coalesce(further.standard, 'MISSING') AS secondary_disability,
    coalesce(CASE WHEN all_mapped THEN program END, 'MISSING') AS title_iii_program,
    coalesce(CASE WHEN all_mapped THEN level END, 'MISSING') AS proficiency,
    t.shown_start AS title_iii_start,
    t.shown_end AS title_iii_end
FROM k12_enrollment
LEFT JOIN served s USING (enrollment_id)
LEFT JOIN taught t USING (enrollment_id)
LEFT JOIN best_entries main ON main.participation_id = s.participation_id AND main.is_primary
LEFT JOIN best_entries further ON further.participation_id = s.participation_id AND NOT further.is_primary
