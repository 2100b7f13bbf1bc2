SELECT event_id, user_id, event_ts, source, event_hour, bytes, resource, action, status, country,
       hour_deviation, access_count_ratio, distinct_resources_ratio, bytes_ratio,
       geo_change_score, failed_attempt_count, is_first_time_resource, is_rare_action,
       is_anomaly, anomaly_type
FROM {{shared/measured_events}}
