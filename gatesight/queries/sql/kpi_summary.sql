SELECT count(*) AS event_count, count(*) FILTER (predicted_anomaly) AS flagged_count,
       count(*) FILTER (labelled) AS labelled_count,
       count(*) FILTER (labelled AND score_rank <= 100) AS caught_top_100,
       100 * caught_top_100 / nullif(labelled_count, 0) AS caught_pct
FROM {{shared/ranking}}
