WITH RECURSIVE triples AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM spaced_words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', one, two, three) AS shingle
    FROM triples
    WHERE three IS NOT NULL OR place = 0
), postings AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached
GROUP BY doc_id
