SELECT event_id,
       row_number() OVER (PARTITION BY event_id ORDER BY excess DESC, feature_no)::INT
           AS deviation_rank,
       feature, feature_value, normal_bound, excess
FROM (
    SELECT *, if(normal_bound = 0, feature_value, (feature_value - normal_bound) / normal_bound)
                  AS excess
    FROM {{shared/feature_values}}
    WHERE predicted_anomaly AND feature_value > normal_bound
)
QUALIFY deviation_rank <= 3
