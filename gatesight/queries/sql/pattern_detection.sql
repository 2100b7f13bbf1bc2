SELECT anomaly_type, count(*) FILTER (score_rank <= 200) AS caught_count, count(*) AS total_count,
       (1000 * caught_count // total_count + 5) // 10 / 100 AS detection_rate
FROM {{shared/ranking}}
WHERE labelled AND anomaly_type IS NOT NULL
GROUP BY anomaly_type
