-- The periods in which the state agency has a version.
SELECT start_date, last_day FROM org_versions WHERE org_kind = 'sea'
