SELECT event_seq, printf('%06d', event_seq) AS event_id, * EXCLUDE (event_seq)
FROM (
    SELECT *, row_number() OVER (
               ORDER BY event_ts, source, user_id, country NULLS FIRST, ip NULLS FIRST,
                        resource NULLS FIRST, action NULLS FIRST, status NULLS FIRST,
                        bytes NULLS FIRST, session_minutes NULLS FIRST, is_anomaly NULLS FIRST,
                        anomaly_type NULLS FIRST) - 1 AS event_seq
    FROM {{shared/accepted_events}}
)
