-- The stored events that have a user and a time.
SELECT *, hour(event_ts AT TIME ZONE 'UTC')::INT AS event_hour,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date, epoch(event_ts) AS seconds,
       CASE WHEN source = 'file' THEN bytes END AS transfer
FROM access_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
