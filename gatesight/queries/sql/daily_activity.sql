SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS event_date, source, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count,
       count(*) FILTER (source = 'app' AND status = 'fail') AS failed_count,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (is_anomaly) AS labelled_count
FROM access_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
