SELECT event_id, user_id, event_ts, failed_attempt_count
FROM {{shared/measured_events}}
