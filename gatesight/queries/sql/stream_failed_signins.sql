WITH windows AS (
    SELECT user_id, event_ts, (floor(epoch(event_ts) / 3600) - unnest(range(24))) * 3600 AS start
    FROM {{normalize_app}}
    WHERE status = 'fail'
)
SELECT user_id, to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end,
       count(*) AS fail_count, min(event_ts) AS first_fail_ts, max(event_ts) AS last_fail_ts
FROM windows
GROUP BY ALL
HAVING count(*) >= 5
