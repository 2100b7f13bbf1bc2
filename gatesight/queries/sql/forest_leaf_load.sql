SELECT leaves.*, coalesce(reached, 0) AS event_count,
       coalesce(reached / (SELECT count(*) FROM feature_rows), 0) / (sample_count / 256)
           AS load_ratio
FROM {{shared/leaves}} AS leaves
LEFT JOIN (SELECT tree_no, node_no, count(*) AS reached
           FROM {{shared/reached_leaves}}
           GROUP BY ALL) USING (tree_no, node_no)
