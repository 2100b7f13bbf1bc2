WITH days AS (
    SELECT user_id, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS event_count,
           count(*) FILTER (source = 'vpn') AS vpn_count,
           count(*) FILTER (source = 'app') AS app_count,
           count(*) FILTER (source = 'file') AS file_count,
           count(*) FILTER (predicted_anomaly) AS flagged_count,
           max(anomaly_score) AS max_score, arg_min(event_id, score_rank) AS top_event_id
    FROM {{shared/ranking}}
    GROUP BY ALL
)
SELECT *, (SELECT sum(flagged_count)::BIGINT FROM days AS week
           WHERE week.user_id = days.user_id
             AND days.event_date - week.event_date BETWEEN 0 AND 6) AS flagged_7_days
FROM days
