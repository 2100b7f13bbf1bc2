WITH delivered AS (
    SELECT *, (user_id, event_ts, source, country, ip, resource, action, status, bytes,
               session_minutes, is_anomaly, anomaly_type) AS content
    FROM {{ingest_feeds}}
), stored AS (
    SELECT (user_id, event_ts, source, country, ip, resource, action, status, bytes,
            session_minutes, is_anomaly, anomaly_type) AS content, count(*) AS copies
    FROM access_events
    GROUP BY ALL
), added AS (
    SELECT d.*
    FROM delivered AS d
    LEFT JOIN stored AS s ON d.content IS NOT DISTINCT FROM s.content
    QUALIFY row_number() OVER (PARTITION BY d.content ORDER BY event_seq) > coalesce(copies, 0)
)
SELECT *, false AS is_new FROM access_events
UNION ALL BY NAME
SELECT (SELECT coalesce(max(event_id), -1) FROM access_events)
           + row_number() OVER (ORDER BY event_seq) AS event_id,
       * EXCLUDE (event_id, event_seq, content), DATE '2025-06-30' AS load_date, true AS is_new
FROM added
