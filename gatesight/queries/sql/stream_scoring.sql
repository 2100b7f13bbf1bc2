SELECT event_id, e.user_id, e.event_ts, source, resource, action, anomaly_score
FROM feature_rows AS e
JOIN {{score_with_saved_forest}} USING (event_id)
WHERE predicted_anomaly
