-- The sound lines stand in for the feed tables that the other statements read.
WITH lines AS MATERIALIZED (
    SELECT parsed.*, raw_line
    FROM {{scan_feed_lines}} AS parsed
    JOIN feed_lines USING (file_name, line_no)
), vpn_logs AS (
    SELECT *, user_id AS vpn_user, time_text AS login_time, ip AS source_ip
    FROM lines WHERE feed = 'vpn' AND NOT malformed
), app_logs AS (
    SELECT *, user_id AS username, time_text AS event_time, resource AS app_name
    FROM lines WHERE feed = 'app' AND NOT malformed
), file_logs AS (
    SELECT *, user_id AS userid, time_text AS ts, resource AS resource_path,
           bytes AS bytes_transferred
    FROM lines WHERE feed = 'file' AND NOT malformed
), bad_times AS (
    SELECT DISTINCT source AS feed, raw_time AS time_text, true AS is_bad
    FROM {{shared/feed_rows}}
    WHERE event_ts IS NULL
)
SELECT feed AS source,
       CASE WHEN malformed THEN 'malformed'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN time_text IS NULL THEN 'missing_time'
            WHEN is_bad THEN 'bad_time' END AS reject_reason,
       raw_line AS rejected_line
FROM lines
LEFT JOIN bad_times USING (feed, time_text)
WHERE reject_reason IS NOT NULL
UNION ALL BY NAME
FROM {{ingest_feeds}}
