SELECT event_id,
       max(z) FILTER (feature = 'hour_deviation') AS hour_deviation,
       max(z) FILTER (feature = 'access_count_ratio') AS access_count_ratio,
       max(z) FILTER (feature = 'distinct_resources_ratio') AS distinct_resources_ratio,
       max(z) FILTER (feature = 'bytes_ratio') AS bytes_ratio,
       max(z) FILTER (feature = 'geo_change_score') AS geo_change_score,
       max(z) FILTER (feature = 'failed_attempt_count') AS failed_attempt_count,
       max(z) FILTER (feature = 'is_first_time_resource') AS is_first_time_resource,
       max(z) FILTER (feature = 'is_rare_action') AS is_rare_action
FROM {{shared/z_values}}
WHERE NOT is_archived
GROUP BY ALL
