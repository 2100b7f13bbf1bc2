SELECT event_id, user_id, event_ts, country, lag(event_id) OVER logins AS previous_event_id,
       lag(country) OVER logins AS previous_country,
       floor(seconds - lag(seconds) OVER logins)::BIGINT AS gap_seconds
FROM {{shared/events}}
WHERE source = 'vpn'
WINDOW logins AS (PARTITION BY user_id ORDER BY event_ts, event_id)
QUALIFY country <> previous_country AND gap_seconds < 7200
