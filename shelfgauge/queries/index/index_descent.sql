-- Every node, reached by walking down from the roots and from the nodes with an unknown parent.
WITH RECURSIVE nodes AS (
    SELECT stat_code, item_code, min(parent_code) AS parent_code, max(weight) AS weight
    FROM index_tree
    GROUP BY stat_code, item_code
),
reached AS (
    SELECT n.stat_code, n.item_code, [n.item_code] AS lineage,
           CASE WHEN n.parent_code IS NULL THEN 'ROOTED' ELSE 'ORPHAN' END AS state
    FROM nodes n
    ANTI JOIN nodes p ON p.stat_code = n.stat_code AND p.item_code = n.parent_code
    UNION ALL
    SELECT n.stat_code, n.item_code, list_append(r.lineage, n.item_code), r.state
    FROM reached r
    JOIN nodes n ON n.stat_code = r.stat_code AND n.parent_code = r.item_code
)
SELECT n.*,
       coalesce(r.state, 'LOOP') AS state,
       CASE WHEN r.state = 'ROOTED' THEN r.lineage END AS lineage,
       NOT EXISTS (
           SELECT 1 FROM nodes c WHERE c.stat_code = n.stat_code AND c.parent_code = n.item_code
       ) AS is_leaf
FROM nodes n
LEFT JOIN reached r USING (stat_code, item_code)
