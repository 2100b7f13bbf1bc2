WITH attempts AS (
    SELECT *, count(*) FILTER (status = 'success') OVER (
               PARTITION BY user_id ORDER BY event_ts, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS episode
    FROM {{shared/events}}
    WHERE source = 'app' AND status IN ('fail', 'success')
)
SELECT s.event_id, user_id, s.event_ts, s.resource, count(*) AS fail_count,
       min(f.event_ts) AS first_fail_ts, count(DISTINCT f.resource) AS app_count
FROM attempts AS s
JOIN attempts AS f USING (user_id, episode)
WHERE s.status = 'success' AND f.status = 'fail' AND s.seconds - f.seconds <= 86400
GROUP BY ALL
HAVING count(*) >= 5
