WITH split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM feed_lines
    WHERE line_no <> 1 AND raw_line <> ''
), unquoted AS (
    SELECT *, [if(x IN ('', 'null', 'nan', 'None', 'N/A'), NULL, x)
               FOR x IN [if(y LIKE '"%', replace(y[2:-2], '""', '"'), y) FOR y IN fields]] AS f
    FROM split
), judged AS (
    SELECT file_name, line_no, feed,
           len(fields) = 7 AND array_to_string(fields, ',') = raw_line
           AND (f[6] IS NULL OR lower(f[6]) IN ('true', 'false'))
           AND (feed <> 'vpn' OR f[5] IS NULL
                OR regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INT) IS NOT NULL)
           AND (feed <> 'file' OR f[4] IS NULL
                OR regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)
               AS sound,
           if(sound, f, NULL) AS v
    FROM unquoted
)
SELECT file_name, line_no, feed, NOT sound AS malformed, v[1] AS user_id, v[2] AS time_text,
       if(feed = 'vpn', v[3], NULL) AS ip,
       if(feed = 'vpn', v[4], NULL) AS country,
       if(feed = 'vpn', v[5], NULL)::INT AS session_minutes,
       if(feed <> 'vpn', v[3], NULL) AS resource,
       if(feed = 'app', v[4], NULL) AS status,
       if(feed = 'app', v[5], NULL) AS user_role,
       if(feed = 'file', v[4], NULL)::BIGINT AS bytes,
       if(feed = 'file', v[5], NULL) AS action,
       lower(v[6]) = 'true' AS is_anomaly, v[7] AS anomaly_type
FROM judged
