WITH nodes AS (
    SELECT *, CASE WHEN sample_count <= 2 THEN sample_count - 1
                   ELSE 2 * (ln(sample_count - 1) + 0.5772156649015329)
                        - 2 * (sample_count - 1) / sample_count END AS expected
    FROM forest_nodes
), moves AS (
    SELECT event_id, tree_no, unnest([node_no >> up FOR up IN range(depth)]) AS node_no
    FROM {{shared/reached_leaves}}
), credits AS (
    SELECT event_id, parent.feature, fsum(parent.expected - child.expected - 1) AS credit
    FROM moves
    JOIN nodes AS child USING (tree_no, node_no)
    JOIN nodes AS parent ON parent.tree_no = child.tree_no AND parent.node_no = child.node_no // 2
    GROUP BY ALL
), savings AS (
    SELECT event_id, feature_no, feature,
           coalesce(credit, 0) / (SELECT count(DISTINCT tree_no) FROM forest_nodes) AS saving
    FROM (SELECT event_id, feature_no, feature FROM feature_rows, {{shared/features}})
    LEFT JOIN credits USING (event_id, feature)
), per_event AS (
    SELECT event_id, list(saving ORDER BY feature_no) AS s,
           first(feature ORDER BY round(saving, 9) DESC, feature_no) AS top_feature
    FROM savings
    GROUP BY ALL
)
SELECT event_id, anomaly_score, top_feature,
       s[1] AS hour_deviation_saving, s[2] AS access_count_ratio_saving,
       s[3] AS distinct_resources_ratio_saving, s[4] AS bytes_ratio_saving,
       s[5] AS geo_change_score_saving, s[6] AS failed_attempt_count_saving,
       s[7] AS is_first_time_resource_saving, s[8] AS is_rare_action_saving
FROM per_event
JOIN {{score_with_saved_forest}} USING (event_id)
