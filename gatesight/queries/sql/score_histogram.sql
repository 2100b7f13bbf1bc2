WITH matches AS (
    SELECT view_id, anomaly_score AS score FROM {{shared/view_matches}}
), bins AS (
    SELECT view_id, bin_no::INT AS bin_no, lo, lo + (bin_no - 1) * ((hi - lo) / 40) AS lower_edge,
           if(bin_no = 40, hi, lo + bin_no * ((hi - lo) / 40)) AS upper_edge
    FROM (SELECT view_id, min(score) AS lo, max(score) AS hi FROM matches GROUP BY ALL),
         range(1, 41) AS numbers(bin_no)
)
SELECT view_id, bin_no, lower_edge, upper_edge,
       count(*) FILTER (if(score = lo, bin_no = 1, lower_edge < score AND score <= upper_edge))
           AS event_count
FROM bins
JOIN matches USING (view_id)
GROUP BY ALL
