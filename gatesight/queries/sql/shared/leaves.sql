SELECT tree_no, node_no, floor(log2(node_no))::INT AS depth, sample_count,
       depth + CASE WHEN sample_count <= 2 THEN sample_count - 1
                    ELSE 2 * (ln(sample_count - 1) + 0.5772156649015329)
                         - 2 * (sample_count - 1) / sample_count END AS path_length
FROM forest_nodes
WHERE feature IS NULL
