WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
words AS MATERIALIZED (
    SELECT is_item, id, row_no, len(words) AS n_words,
           unnest(range(1, greatest(len(words), 1) + 1)) AS place, unnest(words) AS word
    FROM texts
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
    WHERE word IS NOT NULL
),
grams AS (
    SELECT id AS item_id, array_to_string(next_words, ' ') AS gram, len(next_words) AS size
    FROM ahead
    WHERE is_item AND (len(next_words) = 10 OR place = 1)
),
hits AS (
    SELECT w.row_no, g.item_id, unnest(range(w.place, w.place + g.size)) AS place
    FROM (SELECT row_no, place, array_to_string(next_words[:size], ' ') AS gram
          FROM ahead JOIN (SELECT DISTINCT size FROM grams) ON size <= len(next_words)
          WHERE NOT is_item) w
    JOIN grams g USING (gram)
)
SELECT d.id AS doc_id, d.n_words, count(DISTINCT h.place) AS n_hit,
       count(DISTINCT h.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT h.item_id::VARCHAR, ',' ORDER BY h.item_id::VARCHAR), ''))
           AS items_sha256,
       count(h.place) > 0 AS contaminated
FROM words d
LEFT JOIN hits h USING (row_no)
WHERE NOT d.is_item AND d.place = 1
GROUP BY d.row_no, d.id, d.n_words
