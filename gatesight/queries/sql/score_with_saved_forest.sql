SELECT event_id, user_id, event_ts, mean_path_length,
       pow(2, -mean_path_length / (2 * (ln(255) + 0.5772156649015329) - 2 * 255 / 256))
           AS anomaly_score,
       anomaly_score > 0.6 AS predicted_anomaly
FROM feature_rows
JOIN (SELECT event_id, favg(path_length) AS mean_path_length
      FROM {{shared/reached_leaves}}
      GROUP BY ALL) USING (event_id)
