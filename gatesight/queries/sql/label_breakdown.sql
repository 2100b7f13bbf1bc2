SELECT anomaly_type, count(*) AS event_count,
       row_number() OVER (ORDER BY count(*) DESC, anomaly_type)::INT AS size_rank
FROM feature_rows
WHERE anomaly_type IS NOT NULL
GROUP BY anomaly_type
