SELECT event_id, user_id, event_ts, distinct_today, distinct_ever, distinct_resources_ratio
FROM {{shared/measured_events}}
