WITH native AS (
    SELECT source AS feed, user_id AS user_text,
           strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_text,
           ip AS field_3, country AS field_4, session_minutes::TEXT AS field_5,
           is_anomaly, anomaly_type
    FROM access_events WHERE source = 'vpn'
    UNION ALL
    SELECT source, user_id, strftime(event_ts AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M:%S'),
           resource, status, persona, is_anomaly, anomaly_type
    FROM access_events LEFT JOIN user_directory USING (user_id) WHERE source = 'app'
    UNION ALL
    SELECT source, user_id, strftime(event_ts AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ'),
           resource, bytes::TEXT, action, is_anomaly, anomaly_type
    FROM access_events WHERE source = 'file'
)
SELECT feed, nullif(user_text, '') AS user_text, time_text, nullif(field_3, '') AS field_3,
       nullif(field_4, '') AS field_4, nullif(field_5, '') AS field_5, is_anomaly,
       nullif(anomaly_type, '') AS anomaly_type
FROM native
