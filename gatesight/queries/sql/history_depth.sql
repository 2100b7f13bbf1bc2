SELECT event_id, user_id, event_ts, prior_count, history_days, prior_count < 5 AS low_confidence
FROM {{shared/measured_events}}
