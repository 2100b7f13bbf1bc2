WITH first_touches AS (
    FROM {{shared/events}}
    WHERE resource IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, resource ORDER BY event_ts, event_id) = 1
), fresh_deletes AS (
    SELECT *,
           seconds - lag(seconds) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS pause
    FROM first_touches
    WHERE source = 'file' AND action = 'delete'
), bursts AS (
    SELECT *, count(*) FILTER (pause > 600)
                  OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS burst
    FROM fresh_deletes
)
SELECT first(event_id ORDER BY event_ts, event_id) AS first_event_id, user_id,
       min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS delete_count
FROM bursts
GROUP BY user_id, burst
HAVING count(*) >= 5
