WITH flagged AS (
    SELECT *, epoch(event_ts) - lag(epoch(event_ts))
                  OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS pause
    FROM {{shared/ranking}}
    WHERE predicted_anomaly
), incidents AS (
    SELECT *, count(*) FILTER (pause > 1800)
                  OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS incident
    FROM flagged
)
SELECT first(event_id ORDER BY event_ts, event_id) AS first_event_id, user_id,
       min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       count(DISTINCT source)::INT AS source_count, max(anomaly_score) AS max_score,
       arg_min(event_id, score_rank) AS top_event_id, count(*) FILTER (labelled) AS labelled_count
FROM incidents
GROUP BY user_id, incident
