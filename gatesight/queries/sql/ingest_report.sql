SELECT count(*) AS event_count, count(*) FILTER (is_anomaly) AS labelled_count,
       100 * labelled_count / nullif(event_count, 0) AS labelled_pct,
       min(event_ts AT TIME ZONE 'UTC')::DATE AS first_date,
       max(event_ts AT TIME ZONE 'UTC')::DATE AS last_date,
       count(DISTINCT user_id) AS user_count
FROM access_events
