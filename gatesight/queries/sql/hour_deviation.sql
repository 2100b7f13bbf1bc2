SELECT event_id, user_id, event_ts, event_hour, hour_deviation
FROM {{shared/measured_events}}
