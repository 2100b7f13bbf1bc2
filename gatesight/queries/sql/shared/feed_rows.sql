-- Every feed row in the shape of an event; event_ts is null where the time is not valid.
WITH feeds AS (
    SELECT 'vpn' AS source, vpn_user AS raw_user, login_time AS raw_time,
           '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AS shape,
           try_strptime(login_time, '%Y-%m-%d %H:%M:%S') AS parsed,
           country, source_ip AS ip, session_minutes, is_anomaly, anomaly_type
    FROM vpn_logs
    UNION ALL BY NAME
    SELECT 'app' AS source, username AS raw_user, event_time AS raw_time,
           '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?' AS shape,
           try_strptime(event_time, '%m/%d/%Y %H:%M:%S') AS parsed,
           app_name AS resource, 'auth' AS action, status, is_anomaly, anomaly_type
    FROM app_logs
    UNION ALL BY NAME
    SELECT 'file' AS source, userid AS raw_user, ts AS raw_time,
           '\d{8}T\d{6}Z' AS shape,
           try_strptime(ts, '%Y%m%dT%H%M%SZ') AS parsed,
           resource_path AS resource, action, bytes_transferred AS bytes, is_anomaly, anomaly_type
    FROM file_logs
)
SELECT nullif(raw_user, '') AS user_id,
       CASE WHEN regexp_full_match(raw_time, shape) AND year(parsed) > 0
            THEN parsed AT TIME ZONE 'UTC' END AS event_ts,
       source, nullif(country, '') AS country, nullif(ip, '') AS ip,
       nullif(resource, '') AS resource, nullif(action, '') AS action,
       nullif(status, '') AS status, bytes, session_minutes, is_anomaly,
       nullif(anomaly_type, '') AS anomaly_type, raw_user, raw_time
FROM feeds
