SELECT user_id, count(*) AS event_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       avg(event_hour) AS mean_hour, stddev_samp(event_hour) AS std_hour,
       count(*) / greatest(1, (max(seconds) - min(seconds)) / 86400) AS daily_average,
       avg(transfer) AS mean_bytes, count(DISTINCT resource) AS resource_count,
       list_sort(list_distinct(list(if(source = 'vpn', country, NULL)))) AS seen_countries
FROM {{shared/events}}
GROUP BY user_id
