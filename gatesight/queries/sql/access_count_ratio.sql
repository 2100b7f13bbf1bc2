SELECT event_id, user_id, event_ts, recent_count, access_count_ratio
FROM {{shared/measured_events}}
