WITH events AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) - 1 AS prior_count
    FROM {{shared/events}}
), baselines AS (
    SELECT days.event_date, count(event_id) AS baseline_count, avg(event_hour) AS mean_hour,
           stddev_samp(event_hour) AS std_hour, count(transfer) AS transfers,
           avg(transfer) AS mean_transfer
    FROM (SELECT DISTINCT event_date FROM events) AS days
    LEFT JOIN events ON events.event_date < days.event_date
    GROUP BY ALL
)
SELECT event_id, user_id, event_ts, prior_count::INT AS prior_count, baseline_count,
       if(baseline_count < 5, 0, abs(event_hour - mean_hour) / greatest(0.5, std_hour))
           AS global_hour_deviation,
       if(transfer IS NULL OR transfers < 5, 1, transfer / greatest(1, mean_transfer))
           AS global_bytes_ratio
FROM events
JOIN baselines USING (event_date)
WHERE prior_count < 5
