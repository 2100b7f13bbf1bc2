SELECT event_id, user_id, event_ts, source, resource, action, bytes, anomaly_score,
       predicted_anomaly, anomaly_type, row_number() OVER (ORDER BY score_rank) AS view_rank
FROM {{shared/ranking}}
WHERE user_id = 'svc_backup' AND source = 'file' AND anomaly_score >= 0.4
  AND (event_ts AT TIME ZONE 'UTC')::DATE BETWEEN '2025-02-10' AND '2025-02-23'
