WITH statistics AS (
    SELECT feature, count(feature_value) AS value_count, favg(feature_value) AS mean_value,
           stddev_samp(feature_value) AS std_value, min(feature_value) AS min_value,
           quantile_cont(feature_value, 0.25) AS q25, quantile_cont(feature_value, 0.5) AS q50,
           quantile_cont(feature_value, 0.75) AS q75, max(feature_value) AS max_value
    FROM {{shared/features}}
    LEFT JOIN (FROM {{shared/feature_values}} WHERE NOT is_archived) USING (feature)
    GROUP BY ALL
)
SELECT feature, value_count, floor(COLUMNS(* EXCLUDE (feature, value_count)) * 1000 + 0.5) / 1000
FROM statistics
