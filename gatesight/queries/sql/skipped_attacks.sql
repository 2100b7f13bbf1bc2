WITH victims AS (
    SELECT user_id, count(transfer) AS transfers, count(DISTINCT w.resource) AS watched_used
    FROM {{shared/events}} AS e
    LEFT JOIN watched_resources AS w ON e.resource = w.resource
    GROUP BY user_id
), verdicts AS (
    SELECT entry_id, attack_pattern, user_id, attack_date, CASE
        WHEN coalesce(attack_pattern, '') NOT IN (
            'off_hours', 'impossible_travel', 'priv_escalation', 'volume_exfil', 'failed_storm'
        ) THEN 'unknown_pattern'
        WHEN transfers IS NULL THEN 'unknown_user'
        WHEN attack_date IS NULL THEN 'missing_date'
        WHEN attack_date > (SELECT max(event_ts AT TIME ZONE 'UTC') FROM access_events)
            THEN 'after_last_event'
        WHEN attack_pattern = 'volume_exfil' AND transfers = 0 THEN 'no_transfers'
        WHEN attack_pattern = 'priv_escalation'
             AND watched_used = (SELECT count(*) FROM watched_resources) THEN 'no_unused_resource'
    END AS reason
    FROM attack_schedule
    LEFT JOIN victims USING (user_id)
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
