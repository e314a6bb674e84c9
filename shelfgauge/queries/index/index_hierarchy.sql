SELECT stat_code, item_code, parent_code, state,
       lineage[1] AS root_code,
       (len(lineage) - 1)::INTEGER AS depth,
       array_to_string(lineage, '/') AS path,
       is_leaf
FROM {{ index_descent }}
