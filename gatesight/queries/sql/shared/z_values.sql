-- Each feature value, null as 0, in standard deviations from the mean of its own table.
SELECT *, if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS z
FROM (SELECT *, coalesce(feature_value, 0) AS x FROM {{shared/feature_values}})
WINDOW w AS (PARTITION BY is_archived, feature)
