SELECT user_id, event_hour, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS hour_share,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_hour) = 1 AS is_peak
FROM {{shared/events}}
GROUP BY user_id, event_hour
