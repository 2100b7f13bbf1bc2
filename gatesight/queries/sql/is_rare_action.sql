SELECT event_id, user_id, event_ts, action, is_rare_action
FROM {{shared/measured_events}}
