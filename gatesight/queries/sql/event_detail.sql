SELECT view_id, event_id, user_id,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S UTC') AS shown_time,
       source, shown_score, resource, action,
       if(show_labels, nullif(anomaly_type, 'none'), NULL) AS shown_label,
       hour_deviation, access_count_ratio, distinct_resources_ratio, bytes_ratio,
       geo_change_score, failed_attempt_count, is_first_time_resource, is_rare_action
FROM {{shared/view_matches}}
WHERE view_rank = selected_rank
