SELECT score_rank::INT AS score_rank, event_id, user_id, event_ts, source, resource, action,
       anomaly_score
FROM {{shared/ranking}}
WHERE score_rank <= 500
