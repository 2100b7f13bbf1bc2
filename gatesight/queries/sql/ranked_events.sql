SELECT event_id, user_id, event_ts, source, anomaly_score, predicted_anomaly, score_rank,
       row_number() OVER (PARTITION BY user_id ORDER BY score_rank) AS user_rank
FROM {{shared/ranking}}
