SELECT
    compared AS language,
    max(code) FILTER (domain = 'REFLANGUAGE') AS code_639_2,
    max(code) FILTER (domain = 'REFISO6393LANGUAGE') AS code_639_3
FROM option_sets
WHERE domain IN ('REFLANGUAGE', 'REFISO6393LANGUAGE') AND compared <> ''
GROUP BY ALL
