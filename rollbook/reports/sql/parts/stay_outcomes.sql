-- Enrollments with their diploma and exit in standard codes where mapped.
SELECT e.*, d.standard AS diploma, x.standard AS outcome
FROM stays e
LEFT JOIN codes d
    ON d.domain = 'REFHIGHSCHOOLDIPLOMATYPE' AND d.school_year = e.school_year
    AND d.code = upper(rtrim(diploma_type))
LEFT JOIN codes x
    ON x.domain = 'REFEXITORWITHDRAWALTYPE' AND x.school_year = e.school_year
    AND x.code = upper(rtrim(exit_type))
