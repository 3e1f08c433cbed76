SELECT enrollment_id, school_year, reason FROM screened_stays WHERE reason IS NOT NULL
