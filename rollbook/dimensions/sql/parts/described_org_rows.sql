-- Directory rows with the domains of their kind, their standard codes and their best addresses.
SELECT
    o.*,
    type_domain,
    status_domain,
    t.standard AS standard_type,
    s.standard AS status,
    a.mailing.city AS mailing_city,
    a.physical.city AS physical_city,
    upper(rtrim(a.mailing.state_code)) <> upper(rtrim(o.state_code)) AS mails_abroad,
    upper(rtrim(a.physical.state_code)) <> upper(rtrim(o.state_code)) AS lies_abroad
FROM org_rows o
LEFT JOIN (VALUES
    ('lea', 'REFLEATYPE', 'REFOPERATIONALSTATUS/000174'),
    ('school', 'REFSCHOOLTYPE', 'REFOPERATIONALSTATUS/000533'),
    ('authorizer', 'REFCHARTERSCHOOLAUTHORIZERTYPE', NULL),
    ('manager', 'REFCHARTERSCHOOLMANAGEMENTORGANIZATIONTYPE', NULL),
    ('network', 'REFORGANIZATIONTYPE/001156', NULL),
    ('ps_institution', NULL, 'REFOPERATIONALSTATUS/001418')
) AS kinds(org_kind, type_domain, status_domain) USING (org_kind)
LEFT JOIN codes t
    ON t.domain = type_domain AND t.school_year = o.school_year AND t.code = upper(rtrim(org_type))
LEFT JOIN codes s
    ON s.domain = status_domain AND s.school_year = o.school_year
    AND s.code = upper(rtrim(operational_status))
LEFT JOIN (
    SELECT
        org_row_id,
        arg_max({'city': city, 'state_code': state_code}, precedence) FILTER (kind = 'MAILING') AS mailing,
        arg_max({'city': city, 'state_code': state_code}, precedence) FILTER (kind = 'PHYSICAL') AS physical
    FROM org_addresses
    GROUP BY ALL
) a USING (org_row_id)
