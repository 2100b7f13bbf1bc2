SELECT event_id, user_id, event_ts, previous_country, gap_seconds, geo_change_score
FROM {{shared/measured_events}}
