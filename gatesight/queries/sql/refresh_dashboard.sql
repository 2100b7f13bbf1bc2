SELECT view_id, view_rank::INT AS view_rank, count(*) OVER (PARTITION BY view_id) AS match_count,
       event_id, shown_score, user_id,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS shown_time,
       source, resource, action, if(show_labels, anomaly_type, NULL) AS anomaly_type,
       (show_labels AND anomaly_type <> 'none') IS TRUE AS highlighted
FROM {{shared/view_matches}}
QUALIFY view_rank <= 500
