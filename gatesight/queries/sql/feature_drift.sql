WITH curves AS (
    SELECT feature, is_archived, coalesce(feature_value, 0) AS x,
           count(*) FILTER (is_archived) OVER up_to
               / nullif(count(*) FILTER (is_archived) OVER whole, 0) AS old_share,
           count(*) FILTER (NOT is_archived) OVER up_to
               / nullif(count(*) FILTER (NOT is_archived) OVER whole, 0) AS new_share
    FROM {{shared/feature_values}}
    WINDOW whole AS (PARTITION BY feature),
           up_to AS (PARTITION BY feature ORDER BY coalesce(feature_value, 0))
)
SELECT feature,
       count(*) FILTER (is_archived) AS old_count, count(*) FILTER (NOT is_archived) AS new_count,
       avg(x) FILTER (is_archived) AS old_mean, avg(x) FILTER (NOT is_archived) AS new_mean,
       max(abs(old_share - new_share)) AS ks_distance
FROM {{shared/features}}
LEFT JOIN curves USING (feature)
GROUP BY ALL
