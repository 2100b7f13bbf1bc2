SELECT event_id, user_id, event_ts, country, ip, count(*) OVER earlier AS prior_logins,
       count(DISTINCT country) OVER earlier AS known_countries
FROM {{shared/events}}
WHERE source = 'vpn' AND country IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY event_ts, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_logins > 0
    AND row_number() OVER (PARTITION BY user_id, country ORDER BY event_ts, event_id) = 1
