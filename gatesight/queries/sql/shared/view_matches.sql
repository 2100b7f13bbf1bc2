SELECT v.view_id, v.show_labels, v.selected_rank, e.*,
       row_number() OVER (PARTITION BY view_id ORDER BY anomaly_score DESC, event_id) AS view_rank,
       floor(anomaly_score * 10000 + 0.5) / 10000 AS shown_score
FROM analyst_views AS v, scored_archive AS e
WHERE (v.user_id IS NULL OR v.user_id = e.user_id)
  AND (v.source IS NULL OR v.source = e.source)
  AND (date_from IS NULL OR date_to IS NULL
       OR (event_ts AT TIME ZONE 'UTC')::DATE BETWEEN date_from AND date_to)
  AND (min_score IS NULL OR anomaly_score >= min_score)
  AND (predicted_anomaly OR NOT flagged_only)
