-- The investigation's settings stand in for the saved views that the other statements read.
WITH analyst_views AS (
    SELECT 0 AS view_id, NULL::TEXT AS user_id, NULL::TEXT AS source,
           DATE '2025-02-10' AS date_from, DATE '2025-03-02' AS date_to, 0.4::DOUBLE AS min_score,
           false AS flagged_only, true AS show_labels, 1 AS selected_rank
), matches AS MATERIALIZED (
    FROM {{shared/view_matches}}
), opened AS (
    SELECT event_id FROM matches WHERE view_rank = selected_rank
)
SELECT panel, item_no::INT AS item_no, event_id, caption, item_value, lower_bound, upper_bound,
       event_count
FROM (
    SELECT 'ranked' AS panel, view_rank AS item_no, event_id, anomaly_score AS item_value
    FROM matches WHERE view_rank <= 500
    UNION ALL BY NAME
    SELECT 'why' AS panel, feature_no AS item_no, event_id, feature_label AS caption,
           feature_value AS item_value, normal_bound AS upper_bound
    FROM opened JOIN {{shared/feature_values}} USING (event_id) WHERE is_archived
    UNION ALL BY NAME
    SELECT 'summary' AS panel, 1 AS item_no, event_id, explanation AS caption
    FROM opened JOIN {{explanations}} USING (event_id)
    UNION ALL BY NAME
    SELECT 'histogram' AS panel, bin_no AS item_no, lower_edge AS lower_bound,
           upper_edge AS upper_bound, event_count
    FROM {{score_histogram}}
    UNION ALL BY NAME
    SELECT 'labels' AS panel, anomaly_type AS caption, event_count,
           row_number() OVER (ORDER BY event_count DESC, anomaly_type) AS item_no
    FROM {{view_label_counts}}
)
