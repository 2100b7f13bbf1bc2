WITH z_ranking AS (
    SELECT event_id, row_number() OVER (ORDER BY round(max(abs(z)), 6) DESC, event_id) AS z_rank
    FROM {{shared/z_values}}
    WHERE is_archived
    GROUP BY event_id
)
SELECT top_n, count(*) FILTER (labelled) AS labelled_count,
       count(*) FILTER (labelled AND score_rank <= top_n) AS forest_caught,
       count(*) FILTER (labelled AND z_rank <= top_n) AS zscore_caught,
       count(*) FILTER (score_rank <= top_n AND z_rank <= top_n) AS overlap_count
FROM (VALUES (50), (100), (200)) AS sizes(top_n)
LEFT JOIN (FROM {{shared/ranking}} JOIN z_ranking USING (event_id)) ON true
GROUP BY top_n
