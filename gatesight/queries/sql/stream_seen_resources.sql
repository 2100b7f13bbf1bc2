SELECT user_id, resource, first(event_id ORDER BY event_ts, event_id) AS first_event_id,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS access_count
FROM {{shared/events}}
WHERE resource IS NOT NULL
GROUP BY ALL
