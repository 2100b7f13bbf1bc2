SELECT anomaly_type, rule_name, count(*) AS event_count, count(*) FILTER (fires) AS hit_count,
       hit_count / event_count AS hit_rate,
       count(*) FILTER (fires AND NOT predicted_anomaly) AS missed_by_model
FROM (UNPIVOT {{rule_flags}}
      ON COLUMNS(* EXCLUDE (event_id, flag_count)) INTO NAME rule_name VALUE fires)
JOIN scored_archive USING (event_id)
WHERE anomaly_type IS NOT NULL
GROUP BY anomaly_type, rule_name
