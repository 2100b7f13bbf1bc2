SELECT event_id, user_id, event_ts, resource, is_first_time_resource
FROM {{shared/measured_events}}
