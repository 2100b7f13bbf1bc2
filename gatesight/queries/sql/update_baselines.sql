WITH loads AS (SELECT *, date_trunc('week', load_date)::DATE AS loaded_in FROM {{shared/events}})
SELECT user_id, load_week, count(*) FILTER (loaded_in = load_week) AS new_events,
       count(*) AS event_count, avg(event_hour) AS mean_hour, stddev_samp(event_hour) AS std_hour,
       avg(transfer) AS mean_bytes, count(DISTINCT resource) AS resource_count
FROM (SELECT DISTINCT user_id, loaded_in AS load_week FROM loads)
JOIN loads USING (user_id)
WHERE loaded_in <= load_week
GROUP BY ALL
