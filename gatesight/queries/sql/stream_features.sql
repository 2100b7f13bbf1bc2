SELECT event_id, user_id, event_ts, source,
       hour_deviation, access_count_ratio, distinct_resources_ratio, bytes_ratio,
       geo_change_score, failed_attempt_count, is_first_time_resource, is_rare_action
FROM {{shared/measured_events}}
