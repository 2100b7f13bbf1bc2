-- The leaf in which each event ends in each tree, found by walking down from the root.
WITH RECURSIVE walk AS (
    SELECT event_id, tree_no, node_no FROM feature_rows, forest_nodes WHERE node_no = 1
    UNION ALL
    SELECT event_id, tree_no,
           2 * node_no + if(coalesce(CASE feature
               WHEN 'hour_deviation' THEN hour_deviation
               WHEN 'access_count_ratio' THEN access_count_ratio
               WHEN 'distinct_resources_ratio' THEN distinct_resources_ratio
               WHEN 'bytes_ratio' THEN bytes_ratio
               WHEN 'geo_change_score' THEN geo_change_score
               WHEN 'failed_attempt_count' THEN failed_attempt_count
               WHEN 'is_first_time_resource' THEN is_first_time_resource
               WHEN 'is_rare_action' THEN is_rare_action END, 0) <= threshold, 0, 1)
    FROM walk
    JOIN forest_nodes USING (tree_no, node_no)
    JOIN feature_rows USING (event_id)
    WHERE feature IS NOT NULL
)
SELECT * FROM walk JOIN {{shared/leaves}} USING (tree_no, node_no)
