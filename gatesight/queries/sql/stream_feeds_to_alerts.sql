-- Each stage's result stands in for the table that the next stage's statement reads.
WITH access_events AS MATERIALIZED (
    SELECT * REPLACE (event_seq AS event_id) FROM {{ingest_feeds}}
), feature_rows AS MATERIALIZED (
    FROM {{shared/measured_events}}
), scored_archive AS MATERIALIZED (
    SELECT feature_rows.*, anomaly_score
    FROM feature_rows
    JOIN {{score_with_saved_forest}} USING (event_id)
    WHERE predicted_anomaly
)
SELECT user_id, prior_count, event_ts, source, resource, action, anomaly_score, explanation
FROM scored_archive
JOIN {{explanations}} USING (event_id)
