WITH normal AS (
    SELECT user_id, feature, count(*) AS m, list(feature_value ORDER BY feature_value) AS sorted,
           if(m >= 5, sorted[ceil(m / 20)::BIGINT], NULL) AS normal_low,
           if(m >= 5, sorted[ceil(19 * m / 20)::BIGINT], NULL) AS normal_high
    FROM {{shared/feature_values}}
    WHERE NOT predicted_anomaly AND feature_value IS NOT NULL
    GROUP BY user_id, feature
)
SELECT event_id, feature, user_id, feature_value, coalesce(m, 0) AS normal_count,
       normal_low, normal_high,
       (feature_value < normal_low OR feature_value > normal_high) IS TRUE AS outside_range
FROM {{shared/feature_values}}
LEFT JOIN normal USING (user_id, feature)
WHERE predicted_anomaly
