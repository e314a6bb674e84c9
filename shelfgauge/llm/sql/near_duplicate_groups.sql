WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(max(text), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id
),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT o.doc_id, o.other_id
    FROM (SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL) o
    JOIN sizes a ON a.doc_id = o.doc_id
    JOIN sizes b ON b.doc_id = o.other_id
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
