SELECT
    org_id, start_date, end_date, org_name, standard_type AS lea_type, status,
    coalesce(list_position(
        ['Open', 'Closed', 'New', 'Added', 'ChangedBoundary', 'Inactive', 'FutureAgency', 'Reopened'], status
    ), -1) AS status_number,
    CASE
        WHEN is_charter AND standard_type IN ('RegularNotInSupervisoryUnion', 'IndependentCharterDistrict')
            THEN coalesce(c.standard, 'MISSING')
        WHEN EXISTS (FROM org_rows o WHERE o.org_kind = 'lea' AND o.org_id IS NOT NULL AND o.is_charter)
            THEN 'NOTCHR'
        ELSE 'NA'
    END AS charter_status,
    mailing_city, physical_city,
    coalesce(mails_abroad OR lies_abroad, false) AS out_of_state
FROM org_versions v
LEFT JOIN codes c
    ON c.domain = 'REFCHARTERLEASTATUS' AND c.school_year = v.school_year
    AND c.code = upper(rtrim(v.charter_status))
WHERE org_kind = 'lea'
