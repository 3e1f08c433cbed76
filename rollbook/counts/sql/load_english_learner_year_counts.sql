WITH windowed AS (
    SELECT
        *,
        october_first + CASE dayname(october_first) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END
            AS single_day,
        CASE WHEN school_year < 2023 THEN single_day ELSE year_start END AS window_start,
        CASE WHEN school_year < 2023 THEN single_day ELSE year_end END AS window_end
    FROM learner_stays
), instruction AS (
    SELECT
        stay_key,
        CASE WHEN p.proficiency IS NULL OR level.standard IS NOT NULL THEN kind.standard END AS program_type,
        CASE WHEN p.program_type IS NULL OR kind.standard IS NOT NULL THEN level.standard END AS proficiency
    FROM spells p
    LEFT JOIN codes kind
        ON kind.domain = 'REFTITLEIIILANGUAGEINSTRUCTIONPROGRAMTYPE' AND kind.school_year = p.school_year
        AND kind.code = upper(rtrim(p.program_type))
    LEFT JOIN codes level
        ON level.domain = 'REFPROFICIENCYSTATUS' AND level.school_year = p.school_year
        AND level.code = upper(rtrim(p.proficiency))
    WHERE program_kind = 'title_iii'
    QUALIFY row_number() OVER (PARTITION BY stay_key ORDER BY begin_date DESC NULLS LAST, participation_id) = 1
)
SELECT
    enrollment_id, school_year, word AS english_learner, native_language,
    coalesce(program_type, 'MISSING') AS program_type, coalesce(proficiency, 'MISSING') AS proficiency
FROM windowed
LEFT JOIN instruction USING (stay_key)
WHERE entry_date <= window_end AND window_start <= last_day
    AND learner_from <= window_end AND window_start <= learner_until
    AND EXISTS (FROM agency_periods a WHERE a.start_date <= window_end AND window_start <= a.last_day)
QUALIFY precedence = max(precedence) OVER (PARTITION BY enrollment_id)
