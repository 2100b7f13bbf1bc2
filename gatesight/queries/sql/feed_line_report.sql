SELECT file_name, count(*) FILTER (NOT malformed) AS sound_count,
       count(*) FILTER (malformed) AS malformed_count
FROM {{scan_feed_lines}}
GROUP BY file_name
