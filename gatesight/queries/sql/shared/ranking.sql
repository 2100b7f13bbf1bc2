SELECT *, coalesce(is_anomaly, false) AS labelled,
       row_number() OVER (ORDER BY anomaly_score DESC, event_id) AS score_rank
FROM scored_archive
