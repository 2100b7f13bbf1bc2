SELECT event_id, user_id, event_ts, prior_transfers, bytes_ratio
FROM {{shared/measured_events}}
