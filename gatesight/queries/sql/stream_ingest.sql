SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM {{shared/accepted_events}}
