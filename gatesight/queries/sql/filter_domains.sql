SELECT 'user' AS filter_name, row_number() OVER (ORDER BY user_id) AS choice_no,
       user_id AS text_value, NULL::DATE AS date_value, NULL::DOUBLE AS score_value
FROM scored_archive GROUP BY user_id
UNION ALL
SELECT 'source', row_number() OVER (ORDER BY source), source, NULL, NULL
FROM scored_archive GROUP BY source
UNION ALL
SELECT 'date', unnest([1, 2]), NULL,
       (unnest([min(event_ts), max(event_ts)]) AT TIME ZONE 'UTC')::DATE, NULL
FROM scored_archive HAVING count(*) > 0
UNION ALL
SELECT 'score', unnest([1, 2]), NULL, NULL, unnest([min(anomaly_score), max(anomaly_score)])
FROM scored_archive HAVING count(*) > 0
