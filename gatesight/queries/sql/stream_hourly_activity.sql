SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, source,
       count(*) AS event_count,
       count(*) FILTER (source = 'app' AND status = 'fail') AS failed_count,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (load_date - (event_ts AT TIME ZONE 'UTC')::DATE > 1) AS late_count
FROM access_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
