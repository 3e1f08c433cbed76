-- Staff assignments with clean ids, and the id and names by which a holder is recognized.
SELECT
    * REPLACE (
        nullif(upper(rtrim(staff_id)), '') AS staff_id,
        nullif(upper(rtrim(lea_id)), '') AS lea_id,
        nullif(upper(rtrim(school_id)), '') AS school_id,
        school_year::INTEGER AS school_year,
        record_start::DATE AS record_start,
        record_end::DATE AS record_end
    ),
    [coalesce(upper(rtrim(part)), '') FOR part IN [staff_id, first_name, middle_name, last_name]] AS holder,
    make_date(school_year::INTEGER - 1, 12, 1) AS count_date
FROM staff_assignment
