WITH feeds AS (
    SELECT 'vpn' AS feed, count(*) AS row_count, count(*) FILTER (is_anomaly) AS labelled_count
    FROM vpn_logs
    UNION ALL SELECT 'app', count(*), count(*) FILTER (is_anomaly) FROM app_logs
    UNION ALL SELECT 'file', count(*), count(*) FILTER (is_anomaly) FROM file_logs
)
SELECT *, 100 * labelled_count / nullif(row_count, 0) AS labelled_pct
FROM (FROM feeds
      UNION ALL
      SELECT 'total', sum(row_count)::BIGINT, sum(labelled_count)::BIGINT FROM feeds)
