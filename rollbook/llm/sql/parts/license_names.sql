WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_texts
), triples AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM texts
), named AS (
    SELECT doc_id, place, CASE
        WHEN one IN ('mit', 'apache') AND two = 'license' THEN one
        WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
    END AS label
    FROM triples
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN named USING (doc_id)
GROUP BY doc_id
