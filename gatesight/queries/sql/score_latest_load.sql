-- The newest load's features stand in for the table that the scoring statement reads.
WITH feature_rows AS MATERIALIZED (
    FROM {{stream_features}}
    WHERE event_id IN (SELECT event_id FROM access_events
                       QUALIFY load_date = max(load_date) OVER ())
)
SELECT feature_rows.*, anomaly_score, predicted_anomaly,
       row_number() OVER (ORDER BY round(anomaly_score, 9) DESC, event_id) AS load_rank
FROM feature_rows
JOIN {{score_with_saved_forest}} USING (event_id)
