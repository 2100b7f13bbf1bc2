SELECT event_id, anomaly_score, least(100, floor(anomaly_score / 0.9 * 100))::INT AS severity_pct,
       CASE WHEN severity_pct > 66 THEN 'high' WHEN severity_pct > 33 THEN 'medium' ELSE 'low' END
           AS severity
FROM scored_archive
