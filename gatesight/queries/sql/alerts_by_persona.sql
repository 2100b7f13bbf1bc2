SELECT coalesce(d.persona, 'unknown') AS persona, count(DISTINCT user_id) AS user_count,
       count(*) AS event_count, count(*) FILTER (predicted_anomaly) AS flagged_count,
       count(*) FILTER (is_anomaly) AS labelled_count,
       count(*) FILTER (predicted_anomaly AND is_anomaly IS NOT TRUE) AS false_alarms,
       false_alarms / greatest(event_count - labelled_count, 1) AS false_alarm_rate,
       avg(anomaly_score) AS mean_score
FROM scored_archive
LEFT JOIN user_directory AS d USING (user_id)
GROUP BY coalesce(d.persona, 'unknown')
