SELECT view_id, anomaly_type, count(*) AS event_count
FROM {{shared/view_matches}}
WHERE show_labels AND is_anomaly AND anomaly_type IS NOT NULL
GROUP BY ALL
